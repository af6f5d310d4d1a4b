"""Secret scanning with Spark built-ins only: three fixed patterns, plus randomness tests for unknown key formats.

Every long run of encoded characters is a candidate. The tests can only reject the null hypothesis that a candidate
is random; rejected candidates are dropped and the rest are reported. A corpus-wide Benjamini-Hochberg procedure
bounds the expected share of random strings among those dropped, regardless of the number of candidates. It runs
separately for each encoding and power-of-two length band. The significance level halves each time the length
doubles, because the tests have high power on long strings and need a looser threshold on short ones. Texts are read
once and never shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.expressions import cumulative_sums, null_to_empty
from cardmill.llm.randomness import infer_encoding, randomness_p_value
from cardmill.operators.columns import let
from cardmill.workspace import checkpoint

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_CANDIDATE = r"(?<![\w+/-])[\w+/-]{20,}+={0,2}"
# No encoding uses both "+/" and "_-". A run that mixes them is split on each set in turn and the parts are tested.
_SUBCANDIDATE_PATTERNS = (
    r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+={0,2}",
    r"(?<![\w-])[\w-]{20,}+={0,2}",
)
_MIN_LENGTH_BAND = 4
# P-values are rounded up to a log scale with 20 steps per decade, so Benjamini-Hochberg needs only their histogram.
_GRADES_PER_DECADE, _SMALLEST_P = 20, 1e-30


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's `doc_id` and `spans` of (`kind`, `start`, `end`), with end-exclusive code point offsets.

    The kinds are `assign` (a password, secret, token or key assignment, from its name to the end of a value of at
    least 12 characters), `access` (a cloud access key), `hex` (16 or more hex digits) and `random` (a candidate whose
    randomness was not rejected). Spans of different kinds may overlap; they are sorted by start, then by kind in the
    order above. Candidates are at least 20 characters long, and overlapping `random` spans are merged.

    Null and empty texts have no spans, and long texts are scanned in full. Every row is counted and gets its own
    result, including duplicate rows and rows with a null id. Secret values are never stored.
    """
    text = null_to_empty()
    assignments = F.filter(_find_matches(text, _ASSIGNMENT), _has_min_assigned_length)
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _find_matches(text, _ACCESS_KEY), _find_matches(text, _HEX)),
    )
    findings = checkpoint(
        docs.select(
            "doc_id",
            F.concat(
                *(_matches_to_spans(kind, matches) for kind, matches in matches_by_kind)
            ).alias("certain"),
            F.filter(
                F.transform(_find_candidates(text), _score_candidate), F.isnotnull
            ).alias("candidates"),
        )
    )
    thresholds = _fdr_grade_thresholds(
        findings.select(F.inline("candidates")), false_discovery_rate
    )
    random_candidates = F.filter(
        "candidates",
        lambda candidate: F.coalesce(
            candidate["grade"] < F.try_element_at(thresholds, candidate["family"]),
            F.lit(True),
        ),
    )
    spans = F.transform(
        F.sort_array(
            F.concat(
                "certain",
                _matches_to_spans(
                    "random", let(random_candidates, _merge_overlapping_spans)
                ),
            )
        ),
        _with_kind,
    )
    return findings.select("doc_id", spans.alias("spans"))


def _has_min_assigned_length(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of a pattern's leftmost non-overlapping matches.

    Spark returns the matches and the gaps between them but no offsets, so offsets are cumulative sums of their lengths.
    """

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = cumulative_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _find_candidates(text: Column) -> Column:
    """Match long runs of encoded characters, replacing any run that fits no alphabet with its substrings that do."""

    def split_mixed_run(run: Column) -> Column:
        def to_absolute_offsets(submatch: Column) -> Column:
            offsets = (
                (run["start"] + submatch[field]).alias(field)
                for field in ("start", "end")
            )
            return F.struct(submatch["value"].alias("value"), *offsets)

        is_mixed = run["value"].rlike("[+/]") & run["value"].rlike("[_-]")
        submatches = F.concat(
            *(
                _find_matches(run["value"], pattern)
                for pattern in _SUBCANDIDATE_PATTERNS
            )
        )
        return F.when(is_mixed, F.transform(submatches, to_absolute_offsets)).otherwise(
            F.array(run)
        )

    return F.flatten(F.transform(_find_matches(text, _CANDIDATE), split_mixed_run))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into (`start`, `end`) intervals.

    Starts and ends are sorted independently; a start before the previous end belongs to the same interval.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(F.get(ends, i - 1) <= start, F.lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end <= F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(F.sort_array(spans["end"]), partial(merge_sorted, starts)),
    )


def _with_kind(span: Column) -> Column:
    kind = F.get(F.lit(list(KINDS)), span["rank"])
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _matches_to_spans(kind: str, matches: Column) -> Column:
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), rank, match["end"].alias("end")
        ),
    )


def _score_candidate(match: Column) -> Column:
    """Return a candidate's span, test `family` and `grade` (quantized -log10 p-value), or null if no encoding fits."""

    def score(value: Column, encoding: Column) -> Column:
        p_value = F.greatest(randomness_p_value(value, encoding), F.lit(_SMALLEST_P))
        band = F.length(F.bin(F.length(value))) - 1
        result = F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.concat_ws(":", encoding, band).alias("family"),
            band.alias("band"),
            F.floor(-_GRADES_PER_DECADE * F.log10(p_value)).alias("grade"),
        )
        return F.when(encoding.isNotNull(), result)

    unpadded = F.rtrim(match["value"], F.lit("="))
    return let(
        unpadded,
        lambda value: let(
            infer_encoding(value), lambda encoding: score(value, encoding)
        ),
    )


def _fdr_grade_thresholds(candidates: DataFrame, false_discovery_rate: float) -> Column:
    """Map each family to the minimum grade rejected by the Benjamini-Hochberg step-up procedure.

    There are at most 216 families, so the result is safe to collect to the driver.
    """
    family_window = Window.partitionBy("family")
    cumulative_fraction = F.sum("count").over(
        family_window.orderBy(F.desc("grade"))
    ) / F.sum("count").over(family_window)
    alpha = false_discovery_rate * F.pow(0.5, F.col("band") - _MIN_LENGTH_BAND)
    thresholds = (
        candidates.groupBy("family", "band", "grade")
        .count()
        .withColumn(
            "cleared",
            F.pow(10, -F.col("grade") / _GRADES_PER_DECADE)
            <= alpha * cumulative_fraction,
        )
        .filter("cleared")
        .groupBy("family")
        .agg(F.min("grade"))
    )
    return F.create_map(
        *(F.lit(value) for row in thresholds.collect() for value in row)
    ).cast("map<string, long>")
