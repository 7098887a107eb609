"""Shared common table expressions (DuckDB dialect) used to build each query's SQL."""

from __future__ import annotations

from lakeferry.queries.dry_run import NOW

BUSINESS_COLUMNS = [
    "record_id",
    "business_id",
    "tenant_id",
    "business_name",
    "status",
    "country",
    "employees",
    "amount_cents",
    "verified",
    "notes",
    "updated_at",
    "loaded_at",
]

NOW_SQL = f"TIMESTAMP '{NOW}'"


def json_value_sql(name: str) -> str:
    """Return the SQL expression that formats a column of business row `b` for JSON output."""
    return (
        f"strftime(b.{name}, '%Y-%m-%dT%H:%M:%S.%f')"
        if name.endswith("_at")
        else f"b.{name}"
    )


def json_array(element_sql: str, order_by: str) -> str:
    return f"'[' || string_agg({element_sql}, ',' ORDER BY {order_by}) || ']'"


_NAMED_VALUES = ", ".join(
    f"'{name}', {json_value_sql(name)}" for name in BUSINESS_COLUMNS
)
ROW_JSON = f"json_object({_NAMED_VALUES})::VARCHAR"

_NUMBERS = ("record_id", "business_id", "employees", "amount_cents")
_STRINGIFIED_VALUES = ", ".join(
    f"'field{index}', coalesce(to_json({json_value_sql(name)}{'' if name in _NUMBERS else '::VARCHAR'})"
    ", to_json('null'))"
    for index, name in enumerate(BUSINESS_COLUMNS)
)
STRINGIFIED_JSON = f"json_object({_STRINGIFIED_VALUES})::VARCHAR"

_SELECT_ITEMS_PATTERN = r"(?is)^SELECT\s+(\S+(?:\s*,\s*\S+)*)\s+"
_TENANT_PATTERN = r"tenant_id\s*=\s*''([A-Za-z0-9-]+)''"
_SORT_KEY_PATTERN = r"[^\s;]+(?:\s+(?:ASC|DESC))?"
_ORDER_AND_LIMIT_PATTERN = rf"(?:\s+ORDER\s+BY\s+({_SORT_KEY_PATTERN}(?:\s*,\s*{_SORT_KEY_PATTERN})*))?(?:\s+LIMIT\s+(\d+))?\s*"
_RECENT_PREFIX_PATTERN = rf"{_SELECT_ITEMS_PATTERN}FROM lake\.businesses WHERE \(updated_at >= CURRENT_TIMESTAMP - INTERVAL "
_RECENT_PATTERN = rf"{_RECENT_PREFIX_PATTERN}.* DAY .*\) .*;$"
_SIMPLE_RECENT_PATTERN = rf"{_RECENT_PREFIX_PATTERN}''(\d{{1,4}})'' DAY \)(?:\s+AND\s+{_TENANT_PATTERN})?{_ORDER_AND_LIMIT_PATTERN};$"


def _lookup_pattern(table: str) -> str:
    return rf"{_SELECT_ITEMS_PATTERN}FROM\s+lake\.{table}\s+WHERE\s+{_TENANT_PATTERN}{_ORDER_AND_LIMIT_PATTERN};?$"


DECODED = r"""
envelopes AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document
    FROM export_requests
),
decoded AS (
    SELECT * EXCLUDE (document),
        CASE WHEN json_type(document, '$.query') = 'VARCHAR'
            THEN regexp_replace(document ->> '$.query', '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        END AS query_text,
        CASE WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
            WHEN query_text IS NULL THEN 'no_query'
        END AS problem
    FROM envelopes
)"""


def lookups_sql(table: str) -> str:
    """Build CTEs `named` (all requests with a nullable tenant) and `lookups` (tenant not null)."""
    return f"""{DECODED},
named AS (
    SELECT *, nullif(regexp_extract(query_text, '{_lookup_pattern(table)}', 2), '') AS tenant_id
    FROM decoded
),
lookups AS (SELECT * FROM named WHERE tenant_id IS NOT NULL)"""


LOOKUPS = lookups_sql("businesses")

SIZES = (
    "sizes AS (SELECT tenant_id, count(*) AS n_rows FROM businesses GROUP BY tenant_id)"
)

CLASSIFIED = f"""{DECODED},
classified AS (
    SELECT *,
        CASE WHEN regexp_matches(query_text, '{_lookup_pattern("businesses")}') THEN 'tenant_lookup'
            WHEN regexp_matches(query_text, '{_RECENT_PATTERN}') THEN 'recent_changes'
            WHEN query_text IS NOT NULL THEN 'unsupported'
        END AS request_type
    FROM decoded
)"""

_COLUMN = f"({'|'.join(BUSINESS_COLUMNS)})"
_AGGREGATE = (
    rf"count\(\*\)|(count|min|max)\({_COLUMN}\)|(sum|avg)\((employees|amount_cents)\)"
)

VALIDATED = rf"""{CLASSIFIED},
clause_texts AS (
    SELECT request_id, unnest(regexp_extract(
        query_text, '{_lookup_pattern("businesses")}', ['items', 'tenant', 'keys', 'digits']))
    FROM classified WHERE request_type = 'tenant_lookup'
    UNION ALL BY NAME
    SELECT request_id, unnest(regexp_extract(
        query_text, '{_SIMPLE_RECENT_PATTERN}', ['items', 'n_days', 'tenant', 'keys', 'digits']))
    FROM classified WHERE request_type = 'recent_changes' AND regexp_matches(query_text, '{_SIMPLE_RECENT_PATTERN}')
),
clauses AS (
    SELECT request_id,
        nullif(tenant, '') AS tenant_id,
        n_days::INTEGER AS days,
        regexp_split_to_array(lower(items), '\s*,\s*') AS select_items,
        [
            regexp_extract(term, '\S*') || if(regexp_matches(term, '\sdesc$'), ' desc', ' asc')
            FOR term IN regexp_split_to_array(lower(keys), '\s*,\s*') IF keys <> ''
        ] AS sort_keys,
        try_cast(digits AS INTEGER) AS row_limit
    FROM clause_texts WHERE length(digits) <= 9
),
validated AS (
    SELECT *,
        CASE WHEN list_unique(select_items) < len(select_items) THEN NULL
            WHEN regexp_full_match(array_to_string(select_items, ','), '\*|{_COLUMN}(,{_COLUMN})*')
                AND [k FOR k IN sort_keys IF NOT regexp_full_match(k, '{_COLUMN} \w+')] = []
                THEN 'row'
            WHEN request_type <> 'tenant_lookup' OR sort_keys <> [] THEN NULL
            WHEN [i FOR i IN select_items IF NOT regexp_full_match(i, '{_AGGREGATE}')] = []
                THEN 'aggregate'
            WHEN regexp_full_match(array_to_string(select_items, ','), 'distinct\({_COLUMN}\)')
                THEN 'distinct'
        END AS kind,
        CASE WHEN problem IS NOT NULL THEN problem
            WHEN request_type = 'unsupported' THEN 'unsupported'
            WHEN kind IS NULL THEN 'refused'
        END AS query_reason
    FROM classified LEFT JOIN clauses USING (request_id)
)"""


def _column_map_sql(template: str) -> str:
    entries = (
        f"'{name}': {template.format(column=f'b.{name}', wire=json_value_sql(name))}"
        for name in BUSINESS_COLUMNS
    )
    return f"MAP {{{', '.join(entries)}}}"


# Per-column ranks preserve sort order and give sort keys of different types a common type.
ANSWER_ROWS = rf"""{VALIDATED},
cells AS (
    SELECT b.*,
        {_column_map_sql("dense_rank() OVER (ORDER BY {column} NULLS FIRST)")} AS ranks,
        {_column_map_sql("to_json({wire})::VARCHAR")} AS jsons,
        {_column_map_sql("{wire}::VARCHAR")} AS texts
    FROM businesses b
),
row_requests AS (
    SELECT request_id, request_type, select_items, sort_keys, row_limit, tenant_id AS wanted,
        {NOW_SQL} - to_days(days) AS since
    FROM validated WHERE kind = 'row'
),
matches AS (
    SELECT r.*, c.* FROM row_requests r JOIN cells c ON c.tenant_id = r.wanted
    WHERE since IS NULL OR updated_at >= since
    UNION ALL
    SELECT r.*, c.* FROM row_requests r JOIN cells c ON updated_at >= since WHERE wanted IS NULL
),
selected AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id
        ORDER BY
            [ranks[split_part(k, ' ', 1)] * if(k LIKE '% desc', -1, 1) FOR k IN sort_keys],
            record_id
    ) AS row_no
    FROM matches QUALIFY row_limit IS NULL OR row_no <= row_limit
),
different AS (
    SELECT DISTINCT request_id, row_limit, select_items[1][10:-2] AS column_name,
        ranks[column_name] AS place, jsons[column_name] AS json, texts[column_name] AS value_text
    FROM validated JOIN cells USING (tenant_id) WHERE kind = 'distinct'
),
distinct_values AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY place) AS row_no
    FROM different QUALIFY row_limit IS NULL OR row_no <= row_limit
),
aggregate_items AS (
    SELECT request_id, tenant_id, unnest(select_items) AS item,
        generate_subscripts(select_items, 1) AS place
    FROM validated WHERE kind = 'aggregate' AND row_limit IS DISTINCT FROM 0
),
aggregate_inputs AS (
    SELECT request_id, place, item, regexp_extract(item, '\((.*)\)', 1) AS argument,
        jsons[if(argument = '*', 'record_id', argument)] AS json,
        ranks[argument] AS value_rank,
        if(argument = 'employees', employees, amount_cents) AS amount
    FROM aggregate_items LEFT JOIN cells USING (tenant_id)
),
aggregate_values AS (
    SELECT request_id, place, item,
        CASE item[:3]
            WHEN 'cou' THEN count(json)::VARCHAR
            WHEN 'min' THEN arg_min(json, value_rank)
            WHEN 'max' THEN arg_max(json, value_rank)
            WHEN 'sum' THEN sum(amount)::VARCHAR
            WHEN 'avg' THEN (sum(amount) // count(amount))::VARCHAR
        END AS json
    FROM aggregate_inputs GROUP BY request_id, place, item
),
row_answers AS (
    SELECT request_id, row_no, tenant_id, '{{' || array_to_string([
        '"' || item || '":' || coalesce(jsons[item], 'null')
        FOR item IN if(select_items = ['*'], {BUSINESS_COLUMNS}, select_items)
    ], ',') || '}}' AS row_json
    FROM selected
),
answers AS (
    SELECT request_id, row_no, row_json FROM row_answers
    UNION ALL
    SELECT request_id, row_no, '{{"' || column_name || '":' || coalesce(json, 'null') || '}}'
    FROM distinct_values
    UNION ALL
    SELECT request_id, 1,
        '{{' || string_agg('"' || item || '":' || ifnull(json, 'null'), ',' ORDER BY place) || '}}'
    FROM aggregate_values GROUP BY request_id
)"""


def posting_outcomes_sql(max_attempts: int) -> str:
    """Build the `outcomes` CTE: each tenant's expected receipt, given the scripted responses."""
    return f"""
tries AS (
    SELECT tenant_id, attempt, if(r.attempt IS NULL, 200, r.status) AS reply,
        CASE WHEN reply IS DISTINCT FROM 429 THEN 1000 * attempt
            WHEN regexp_full_match(retry_after, '[0-9]{{1,9}}') THEN 1000 * retry_after::BIGINT
            ELSE 2000 * attempt
        END AS wait_ms,
        coalesce(
            min(attempt) FILTER (reply BETWEEN 200 AND 299) OVER (PARTITION BY tenant_id),
            {max_attempts}
        ) AS attempts
    FROM (
        SELECT DISTINCT tenant_id, unnest(range(1, {max_attempts + 1})) AS attempt FROM businesses
    )
    LEFT JOIN endpoint_replies r USING (tenant_id, attempt)
),
outcomes AS (
    SELECT tenant_id, attempts::INTEGER AS attempts,
        max(reply) FILTER (attempt = attempts) AS last_status,
        coalesce(last_status BETWEEN 200 AND 299, false) AS delivered,
        coalesce(sum(wait_ms) FILTER (attempt < attempts), 0)::BIGINT AS wait_ms
    FROM tries GROUP BY tenant_id, attempts
)"""


def batches_sql(
    source: str, order_by: str, keys: str = "tenant_id", row_json: str = ROW_JSON
) -> str:
    """Build the `batches` CTE: `source` partitioned by `keys`, in ordered batches of up to 100."""
    return f"""
placed AS (
    SELECT {keys}, {row_json} AS json,
        row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) - 1 AS place
    FROM {source}
),
batches AS (
    SELECT {keys}, place // 100 AS batch_no, count(*)::INTEGER AS n_rows,
        {json_array("json", "place")} AS payload
    FROM placed WHERE tenant_id IS NOT NULL GROUP BY {keys}, batch_no
)"""
