"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They are deliberately simple and share no code with the Spark implementation, so that they serve as an
independent reference in parity tests.
"""

LINE_BREAK_PATTERN = r"\\[^\n\r\x{85}\x{2028}\x{2029}]br\\"

# Split each result on line break markers and derive its value, comment and result group.
_SPLIT_CTES = r"""
cut AS (SELECT *, regexp_split_to_array(result, '{break}') AS pieces FROM {source}),
trimmed AS (
    SELECT *, list_max(list_transform(pieces, lambda piece, i: CASE WHEN piece <> '' THEN i END)) AS last_filled
    FROM cut),
split AS (
    SELECT *, pieces[1] AS value,
           CASE WHEN last_filled > 1 THEN array_to_string(pieces[2:last_filled], '\.br\') END AS comment,
           CASE WHEN last_filled > 1 THEN 'resultWithComment' ELSE 'resultOnly' END AS result_group
    FROM trimmed)"""

_CLASSIFIED_CTES = r""",
flagged AS (
    SELECT *,
           regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
               || '|0[xX]([[:xdigit:]]+\.?[[:xdigit:]]*|\.[[:xdigit:]]+)[pP][+-]?\d+)[fFdD]?)')
               OR regexp_full_match(value, '[+-]?\p{Nd}{1,18}') AS is_numeric,
           regexp_full_match(value, '\p{Nd}*') AS is_digits,
           regexp_matches(value, '(^|[^\pL\p{Nd}_])([pP][oO][sS]|[nN][eE][gG])') AS is_posneg,
           regexp_matches(value, '[<>=]') AS is_range,
           regexp_matches(value, '\d[[:space:]]?[a-zA-Z]+/[a-zA-Z]') AS is_unit
    FROM split),
classified AS (
    SELECT *, CASE WHEN is_numeric THEN 'numeric' WHEN is_posneg THEN 'posneg' WHEN is_range THEN 'range'
                   WHEN is_unit THEN 'unit' WHEN value IS NOT NULL THEN 'other' END AS category,
           result_group || '_' || category AS label
    FROM flagged),
categories AS (SELECT unnest(['numeric', 'posneg', 'range', 'unit', 'other']) AS category),
profile_labels AS (
    SELECT unnest(['resultOnly_' || category, 'resultWithComment_' || category]) AS label FROM categories),
numbers AS (
    SELECT *, TRY_CAST(trim(value, ' ') AS DOUBLE) AS number FROM split
    WHERE regexp_full_match(trim(value, ' '), '[+-]?\d{1,15}(\.\d+)?'))"""

# Merge the change feed into the results table, applying the latest message per key.
MERGE_CTES = """
usable AS (
    SELECT DISTINCT * FROM lab_feed
    WHERE order_number IS NOT NULL AND ordered_datetime IS NOT NULL AND test_code_ordered IS NOT NULL
      AND message_type IN ('new', 'correct', 'cancel')),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY order_number, ordered_datetime, test_code_ordered) AS n_messages
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_number, ordered_datetime, test_code_ordered
                               ORDER BY sent_at DESC, message_id DESC) = 1),
merged AS (
    SELECT * FROM lab_results ANTI JOIN winners USING (order_number, ordered_datetime, test_code_ordered)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at, message_type, n_messages) FROM winners WHERE message_type <> 'cancel')"""

DEFAULT_ITEM_EXPR = "CASE WHEN coalesce(battery_name, '') IN ('', 'Electrolytes') THEN test_name ELSE battery_name END"

# Alternative item mapping: use the battery name for allowlisted batteries and the test name otherwise.
ALLOWLIST_ITEM_EXPR = """CASE WHEN battery_name IN (
    'CBC & Differential', 'Complete Blood Count', 'Arterial Gas Plus O2HB', 'Susceptibility',
    'BLD CULT C&S Routine', 'Urine C&S', 'Calcium,Ionized Syringe', 'Creatinine,Blood', 'MRSA CULT Screen')
    THEN battery_name ELSE test_name END"""


def classified(source: str = "lab_results") -> str:
    """Build the ``split``, ``flagged``, ``classified``, ``numbers``, ``categories`` and ``profile_labels`` CTEs."""
    return (
        _SPLIT_CTES.format_map({"break": LINE_BREAK_PATTERN, "source": source})
        + _CLASSIFIED_CTES
    )


def shape(expr: str) -> str:
    """Build a SQL expression that lowercases ASCII letters, masks digit runs as 9 and normalizes whitespace."""
    lower_expr = (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"trim(regexp_replace(regexp_replace({lower_expr}, '[0-9]+', '9', 'g'), '[[:space:]]+', ' ', 'g'), ' ')"


def has_word(expr: str, condition: str) -> str:
    """Build a SQL predicate that checks whether any lowercased ``word`` in the text satisfies ``condition``."""
    return rf"len(list_filter(regexp_extract_all(lower({expr}), '[\pL\p{{Nd}}_]+'), lambda word: {condition})) > 0"


def is_negated(expr: str) -> str:
    """Build a SQL predicate that checks whether the text contains a negation term."""
    return has_word(
        expr, "word IN ('no', 'not') OR word LIKE 'non%' OR word LIKE 'undetect%'"
    )


def mentions(source: str = "lab_results") -> str:
    """Build the ``mentions`` CTE, which adds the five mention flags to each row."""
    return f"""
mentions AS (
    SELECT *, contains(lower(result), 'present') AS has_present, contains(lower(result), 'detect') AS has_detect,
           {is_negated("result")} AS is_negated,
           {has_word("result", "word LIKE 'pos%'")} AS has_pos,
           {has_word("result", "word LIKE 'neg%'")} AS has_neg
    FROM {source})"""


def baskets(
    source: str = "lab_results", item: str = DEFAULT_ITEM_EXPR, scope: str = "0"
) -> str:
    """Build the ``lines``, ``members`` and ``baskets`` CTEs, with the ``scope`` expression as an extra grouping key."""
    return f"""
lines AS (
    SELECT *, {scope} AS scope, {item} AS item FROM {source}
    WHERE patient_mrn IS NOT NULL AND ordered_datetime IS NOT NULL AND ({item}) IS NOT NULL),
members AS (SELECT DISTINCT scope, patient_mrn, ordered_datetime, item FROM lines),
baskets AS (
    SELECT scope, patient_mrn, ordered_datetime, list(item ORDER BY item) AS items,
           string_agg(item, '::' ORDER BY item) AS basket, count(*) AS n_items
    FROM members GROUP BY ALL)"""


def itemsets(
    min_support: float = 0.05, min_count: int = 1, max_size: int | None = None
) -> str:
    """Defines ``itemsets`` and, with every measure, ``candidates`` over ``baskets``. Needs WITH RECURSIVE."""
    is_frequent = f"sum(weight) OVER same_set >= {min_count} AND sum(weight) OVER same_set / n_baskets >= {min_support}"
    return f"""
patterns AS (
    SELECT scope, items, count(*) AS weight, sum(count(*)) OVER (PARTITION BY scope)::BIGINT AS n_baskets,
           row_number() OVER (ORDER BY scope, items) AS pattern
    FROM baskets GROUP BY scope, items),
pattern_items AS (SELECT scope, pattern, weight, n_baskets, unnest(items) AS item FROM patterns),
occurrences AS (
    SELECT scope, pattern, weight, n_baskets, [item] AS chosen FROM pattern_items
    WINDOW same_set AS (PARTITION BY scope, item) QUALIFY {is_frequent}
    UNION ALL
    SELECT scope, pattern, weight, n_baskets, list_append(chosen, item)
    FROM occurrences JOIN (SELECT pattern, item FROM pattern_items) USING (pattern)
    WHERE item > chosen[-1] AND {f"len(chosen) < {max_size}" if max_size else "true"}
    WINDOW same_set AS (PARTITION BY scope, chosen, item) QUALIFY {is_frequent}),
itemsets AS (
    SELECT scope, chosen AS items, array_to_string(chosen, '::') AS itemset, len(chosen) AS n_items, n_baskets,
           sum(weight)::BIGINT AS freq, sum(weight) / n_baskets AS support
    FROM occurrences GROUP BY scope, chosen, n_baskets),
candidates AS (
    SELECT whole.scope, whole.n_baskets, x.items AS left_items, x.itemset AS antecedent, member AS consequent,
           whole.freq AS freq_union, x.freq AS freq_antecedent, y.freq AS freq_consequent, whole.support,
           whole.freq / x.freq AS confidence, whole.n_baskets::DOUBLE * whole.freq / (x.freq::DOUBLE * y.freq) AS lift,
           CASE WHEN confidence = 1 THEN -1 ELSE (1 - whole.support) / (1 - confidence) END AS conviction
    FROM (SELECT *, unnest(items) AS member FROM itemsets) whole
    JOIN itemsets x ON x.scope IS NOT DISTINCT FROM whole.scope
                   AND x.items = list_filter(whole.items, lambda other: other <> member)
    JOIN itemsets y ON y.scope IS NOT DISTINCT FROM whole.scope AND y.items = [member]),
rules AS (SELECT * FROM candidates WHERE confidence >= 0.8)"""


# Basket, itemset and association rule CTEs over the results table, using the default thresholds.
MINING_CTES = f"RECURSIVE {baskets()}, {itemsets()}"
