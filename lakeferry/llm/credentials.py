"""Secret detection, including multi-part credentials that are only detectable by co-occurrence.

A username, short key or host is harmless on its own and too common to report. It is reported only
when the complementary parts of a credential occur in the same section of the text, regardless of
the section's length. The scan uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from lakeferry.llm import frames
from lakeferry.llm.spans import replace_spans

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        is_strong: Whether a match is reported even without complementary parts.
        check: Validation regex for each match. Matches that fail are dropped, not retried.
        hint: Cheap prefilter regex. It must match every text that `pattern` matches.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    check: str = ""
    hint: str = ""


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = r"(?:password|passwd|secret|token|api_?key)"
_SECRET_CHAR = r"[A-Za-z0-9+/_.=-]"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i){_SECRET_NAME}{_ASSIGNMENT}{_SECRET_CHAR}+",
        is_strong=True,
        check=rf"(?i)\A{_SECRET_NAME}{_ASSIGNMENT}{_SECRET_CHAR}{{6}}",
        hint="[:=]",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16}[A-Z0-9]*", is_strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24}[0-9a-f]*", is_strong=True),
    Detector(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|(?:client|app|account|key)_?(?:s?id|name))"
        rf"{_ASSIGNMENT}[a-z0-9._@-]{{3}}[a-z0-9._@-]*",
        hint="[:=]",
    ),
    Detector("session", IDENTIFIER, r"ASIA[A-Z0-9]{16}(?![A-Z0-9])"),
    Detector(
        "passcode",
        SECRET,
        rf"(?i)(?<![a-z])(?:(?:pass|pwd|pw|pin|auth|(?<!api_)key){_ASSIGNMENT}"
        rf"""|{_SECRET_NAME}{_ASSIGNMENT}(?!{_SECRET_CHAR}{{6}}))[^\s"',;]{{4}}[^\s"',;]*""",
        hint="[:=]",
    ),
    Detector(
        "random",
        SECRET,
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32}[A-Za-z0-9+/_-]*={0,2}",
        check=r"\A(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=[^0-9]*+[0-9])",
        hint="[0-9]",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""
        rf"|(?:host(?:name)?|server){_ASSIGNMENT}[a-z0-9.-]++(?::[0-9]+)?(?!://))",
        hint="[:=]",
    ),
)

# A blank line or an INI-style section header starts a new scope.
_SCOPE_BREAK = Detector("break", "break", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\])")


@dataclass(frozen=True)
class SecretScanner:
    """Reports strong matches, and weak matches with complementary parts in the same scope.

    An identifier requires a secret, a secret requires an identifier or an endpoint, and an endpoint
    requires both other roles. Overlapping parts do not count as complementary. Null text is treated
    as empty. Each row is scanned independently and in full, even if its ID is null or duplicated.
    Other columns do not affect the scan, and empty input produces empty output.
    """

    detectors: Sequence[Detector] = DETECTORS
    id_column: str = "doc_id"
    text_column: str = "text"

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `spans`, sorted by start offset, then detector order."""
        return self._found(docs).select("doc.doc_id", "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span with its role, such as `[SECRET]`, preserving all rows and columns."""
        return replace_spans(docs, self._found(docs), self.id_column, self.text_column)

    def _found(self, docs: DataFrame) -> DataFrame:
        text = frames.text_or_empty(self.text_column)
        indexed_detectors = enumerate([*self.detectors, _SCOPE_BREAK])
        scanned = docs.select(
            monotonically_increasing_id().alias("row"),
            frames.document_key(self.id_column, self.text_column).alias("doc"),
            concat(*(_find_matches(text, *item) for item in indexed_detectors)).alias(
                "matches"
            ),
        )
        scanned = frames.store(scanned, "scanned")
        parts = frames.store(self._parts(scanned), "credential-parts")
        findings = parts.where("is_strong").unionByName(self._linked(parts))
        replacement = concat(lit("["), upper("role"), lit("]")).alias("replacement")
        span = struct("start", "detector", "end", "kind", replacement)
        spans = findings.groupBy("row").agg(
            sort_array(collect_list(span)).alias("spans")
        )
        with_spans = scanned.join(spans, "row", "left")
        return with_spans.select("doc", coalesce("spans", array()).alias("spans"))

    def _parts(self, scanned: DataFrame) -> DataFrame:
        """Return the valid matches with their offsets and scope index."""

        def get_detector_attr(name: str) -> Column:
            values = array(
                *(lit(getattr(detector, name)) for detector in self.detectors)
            )
            return get(values, col("detector")).alias(name)

        is_break = col("detector") == len(self.detectors)
        detector_window = Window.partitionBy("row", "detector").orderBy("number")
        doc_window = Window.partitionBy("row").orderBy("start")
        return (
            scanned.select("row", inline("matches"))
            .repartition("row")
            .withColumn(
                "end",
                F.sum(col("gap") + col("length")).over(detector_window).cast("int"),
            )
            .withColumn("start", col("end") - col("length"))
            .withColumn("scope", count_if(is_break).over(doc_window))
            .where(col("is_valid") & ~is_break)
            .select(
                *("row", "scope", "start", "end", "detector"),
                *map(get_detector_attr, ("kind", "role", "is_strong")),
            )
        )

    def _linked(self, parts: DataFrame) -> DataFrame:
        """Return the weak matches that have complementary parts in the same scope.

        A role has a match disjoint from a part if its first match ends before the part or its last
        starts after it. This avoids pairwise comparisons, however many parts a scope contains.
        """
        start = col("start")
        end = col("end")
        scope_window = Window.partitionBy("row", "scope")

        def has_disjoint_match(role: str) -> Column:
            first_end = F.min(when(col("role") == role, end)).over(scope_window)
            last_start = F.max(when(col("role") == role, start)).over(scope_window)
            return (first_end <= start) | (last_start >= end)

        has_role = {
            role: has_disjoint_match(role) for role in (IDENTIFIER, SECRET, ENDPOINT)
        }
        is_complete = (
            when(col("role") == IDENTIFIER, has_role[SECRET])
            .when(col("role") == SECRET, has_role[IDENTIFIER] | has_role[ENDPOINT])
            .otherwise(has_role[IDENTIFIER] & has_role[SECRET])
        )
        flagged = parts.withColumn("is_complete", is_complete)
        return flagged.where(col("is_complete") & ~col("is_strong")).drop("is_complete")


def _find_matches(text: Column, detector_idx: int, detector: Detector) -> Column:
    """Return each match's length and preceding gap, since Spark cannot list match offsets."""
    matches = regexp_extract_all(text, lit(detector.pattern), 0).alias("match")
    gaps = split(text, detector.pattern).alias("before")

    def to_match_struct(entry: Column, match_idx: Column) -> Column:
        return struct(
            lit(detector_idx).alias("detector"),
            match_idx.alias("number"),
            length(entry["before"]).alias("gap"),
            length(entry["match"]).alias("length"),
            entry["match"].rlike(detector.check).alias("is_valid"),
        )

    entries = F.filter(
        arrays_zip(matches, gaps), lambda entry: entry["match"].isNotNull()
    )
    has_match = text.rlike(detector.hint) & text.rlike(detector.pattern)
    return when(has_match, transform(entries, to_match_struct)).otherwise(array())
