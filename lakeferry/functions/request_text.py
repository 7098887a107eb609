"""Parse the JSON request envelope and the two supported query forms.

    lookup  SELECT items FROM table WHERE tenant_id = 'id' [ORDER BY keys] [LIMIT n] [;]
    recent  SELECT items FROM table WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL ~ DAY ~) ~;

Each `~` matches any text. A recent-changes request is *plain* if it has the form

    ... INTERVAL 'days' DAY ) [AND tenant_id = 'id'] [ORDER BY keys] [LIMIT n];

Request text is untrusted input, so the patterns never backtrack into a repetition: they fully
match input of any length in linear time and constant stack space.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

TENANT_LOOKUP = "tenant_lookup"
RECENT_CHANGES = "recent_changes"

MALFORMED = "malformed"
NO_QUERY = "no_query"
UNSUPPORTED = "unsupported"
REFUSED = "refused"

# Characters U+0000 to U+0020, trimmed from both ends of the query text.
_TRIM_CHARS = "".join(map(chr, range(0x21)))

_FORBIDDEN_CONJUNCTION_KEYWORDS = "OR|UNION|INTERSECT|EXCEPT|MINUS|GROUP|HAVING|WINDOW|ORDER|SORT|CLUSTER|DISTRIBUTE|LIMIT|OFFSET"
_MAX_NESTING = 4


def extract_query_field(body: Column) -> Column:
    """Extract the `query` field of a strictly parsed JSON object as a variant of any type."""
    return try_variant_get(try_parse_json(body), "$.query", "variant")


def query_text(query: Column) -> Column:
    """Return the trimmed text of an `extract_query_field` result, or null if it is not a string."""
    text = btrim(query.cast("string"), lit(_TRIM_CHARS))
    return when(schema_of_variant(query) == "STRING", text)


def classify_envelope_error(body: Column) -> Column:
    """Classify a body without query text: `no_query` for a valid object, otherwise `malformed`."""
    is_object = body.rlike(r"\A\s*+\{") & try_parse_json(body).isNotNull()
    return when(is_object, NO_QUERY).otherwise(MALFORMED)


def select_items(items: Column) -> Column:
    """Parse a SELECT list into an array of lowercase items."""
    return split(regexp_replace(_ascii_lower(items), r"\s++", ""), ",")


def parse_order_keys(keys: Column) -> Column:
    """Parse ORDER BY keys into an array such as `["country asc", "employees desc"]`."""
    normalized = regexp_replace(
        regexp_replace(_ascii_lower(keys), r"\s++", " "), " ?, ?", ","
    )
    with_direction = regexp_replace(normalized, r"(?=,|\z)(?<! asc| desc)", " asc")
    return when(keys != "", split(with_direction, ",")).otherwise(array())


@dataclass(frozen=True)
class RequestPatterns:
    """Regexes for one table's supported queries. ASCII case-insensitive except for tenant ids."""

    table_name: str
    tenant_column: str = "tenant_id"
    updated_column: str = "updated_at"

    def lookup_tenant(self, text: Column) -> Column:
        """Extract the tenant id from a lookup, or return null for any other text."""
        return get(regexp_extract_all(text, lit(self._lookup), 2), 0)

    def request_type(self, text: Column) -> Column:
        """Classify text as `tenant_lookup`, `recent_changes` or `unsupported`, preserving nulls."""
        return (
            when(text.rlike(self._lookup), TENANT_LOOKUP)
            .when(text.rlike(self._recent), RECENT_CHANGES)
            .when(text.isNotNull(), UNSUPPORTED)
        )

    def clauses(self, text: Column, request_type: Column) -> Column:
        """Parse a lookup or plain recent-changes request into `[tenant, days, limit, keys, items]`.

        Missing clauses are empty strings, and other requests return null. To extract all five in
        one match, they are joined with semicolons, which only `items` can contain, and then split.
        """
        delimited = when(
            request_type == TENANT_LOOKUP,
            regexp_replace(text, self._lookup, "${tenant};;${limit};${keys};${items}"),
        ).when(
            (request_type == RECENT_CHANGES) & text.rlike(self._plain),
            regexp_replace(
                text, self._plain, "${tenant};${days};${limit};${keys};${items}"
            ),
        )
        return split(delimited, ";", 5)

    def single_tenant_clauses(self, text: Column, request_type: Column) -> Column:
        """Like `clauses`, but for any single-tenant request, with a predicate in place of days."""
        delimited = when(
            request_type == TENANT_LOOKUP,
            regexp_replace(
                text, self._lookup, "${tenant};TRUE;${limit};${keys};${items}"
            ),
        ).when(
            (request_type == RECENT_CHANGES) & text.rlike(self._confined),
            regexp_replace(
                text,
                self._confined,
                "${tenant};${before}${after};${limit};${keys};${items}",
            ),
        )
        return split(delimited, ";", 5)

    @property
    def _lookup(self) -> str:
        from_where = (
            rf"FROM\s++{_quote_regex(self.table_name)}\s++WHERE\s++{self._tenant_term}"
        )
        return rf"{self._select}{from_where}{self._order_and_limit};?\z"

    @property
    def _recent(self) -> str:
        return rf"{self._select}{self._recent_opening}(?>.*? DAY )(?>.*?\) ).*;\z"

    @property
    def _plain(self) -> str:
        interval = r"'(?<days>\d{1,4})' DAY \)(?= )"
        tenant = rf"(?:\s++AND\s++{self._tenant_term})?"
        return rf"{self._select}{self._recent_opening}{interval}{tenant}{self._order_and_limit};\z"

    @property
    def _confined(self) -> str:
        tenant = rf"\s++AND\s++{_quote_regex(self.tenant_column)}\s*+=\s*+'"
        # An AND inside BETWEEN or CASE is not a top-level conjunction of row predicates.
        before = rf"(?<before>(?:(?!{tenant}){_conjunction_token_pattern('|BETWEEN|CASE')})++)"
        after = rf"(?<after>(?:\s++AND\b(?:{_conjunction_token_pattern()})++)?)"
        where_clause = rf"WHERE {before}{tenant}(?<tenant>[^';\\]*+)'{after}"
        from_where = f"FROM {_quote_regex(self.table_name)} {where_clause}"
        return rf"{self._select}{from_where}{self._order_and_limit};\z"

    @property
    def _select(self) -> str:
        items = _comma_list_pattern(
            r"\s", next_clause=rf"FROM\s++{_quote_regex(self.table_name)}\s"
        )
        return rf"(?is)\ASELECT\s++(?<items>{items})\s++"

    @property
    def _tenant_term(self) -> str:
        return (
            rf"{_quote_regex(self.tenant_column)}\s*+=\s*+'(?<tenant>[A-Za-z0-9-]++)'"
        )

    @property
    def _recent_opening(self) -> str:
        return _quote_regex(
            f"FROM {self.table_name} WHERE ({self.updated_column} >= CURRENT_TIMESTAMP - INTERVAL "
        )

    @property
    def _order_and_limit(self) -> str:
        keys = _comma_list_pattern(
            r"\s;", next_clause=r"LIMIT\s++\d", suffix=r"(?:\s++(?:ASC|DESC))?"
        )
        return rf"(?:\s++ORDER\s++BY\s++(?<keys>{keys}))?(?:\s++LIMIT\s++(?<limit>\d++))?\s*+"


def _comma_list_pattern(excluded_chars: str, next_clause: str, suffix: str = "") -> str:
    """Build a regex for comma-separated tokens, each with an optional suffix.

    Tokens may contain anything but `excluded_chars`, including commas, so a list can have a
    trailing comma. `next_clause` distinguishes the clause after such a comma from another token.
    """
    token_char = f"[^{excluded_chars}]"
    non_comma_char = f"[^{excluded_chars},]"
    alternatives = (
        rf"{non_comma_char}++",
        rf",[\s,]*+(?!{next_clause}){non_comma_char}",
        rf"(?=\s){suffix}\s*+,\s*+{token_char}",
    )
    return rf"{token_char}(?:{'|'.join(alternatives)})*+(?:,(?:\s*+,)*+|{suffix})"


def _conjunction_token_pattern(extra_forbidden: str = "") -> str:
    """Build a regex for one predicate token, rejecting top-level OR and clause keywords.

    Uncommon syntax, such as comments, escapes and deep nesting, does not match.
    """
    atom = r"""'[^';\\]*+'|[^\w\s'"`();/|-]|/(?!\*)|\|(?!>)|-(?!-)"""
    group = "(?!)"
    for _ in range(_MAX_NESTING):
        group = rf"\((?:[\w\s]++|{atom}|{group})*+\)"
    return rf"\s*+(?:(?!(?:{_FORBIDDEN_CONJUNCTION_KEYWORDS}{extra_forbidden})\b)\w++|{atom}|{group})"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
