"""Detect and redact credentials, including multi-part credentials identified by proximity.

Strong matches are always reported. Weak matches, such as a user name, a short password or a host, are inconclusive
alone. They are reported only if a complementary part occurs nearby in the same *scope*, the text between two blank
lines or ``[section]`` headers. A secret complements an identifier or an endpoint, and vice versa.

Texts are scanned once, and only match offsets are shuffled. Proximity is checked with a binned interval join, so the
cost per document scales linearly with its number of parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    exists,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cartlens.llm.documents import (
    slice_outside_spans,
    document_key,
    to_keyed_rows,
    let,
    merge_spans,
    text_or_empty,
)
from cartlens.sources.storage import Workspace, materialize


@dataclass(frozen=True)
class Part:
    """A kind of credential part, detected as the leftmost non-overlapping matches of a regex.

    Attributes:
        role: ``secret``, ``identifier`` or ``endpoint``.
        value_group: the capture group to redact, which must be at the end of the match; 0 for the whole match.
        min_value: the minimum value length. Matches with shorter values are dropped.
        is_weak: whether a match needs a complementary part to be reported.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_value: int = 1
    is_weak: bool = True


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""(?!\[)([^\s"',;]++)"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Common key names for each role in configuration files and connection strings.
_SECRET_NAMES = "password|passwd|passphrase|pass|pwd|secret|token|(?:api|secret|secret_?access|account)_?key"
_IDENTIFIER_NAMES = "user(?:_?name|_?id)?|uid|login|(?:client|app|key|access_?key)_?id|account_?(?:id|name|sid)"
_ENDPOINT_NAMES = "host(?:name)?|server|endpoint"

PARTS = (
    Part(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        False,
    ),
    Part("access", "identifier", "AKIA[A-Z0-9]{14,}", is_weak=False),
    Part("hex", "secret", "[0-9a-f]{16,}", is_weak=False),
    Part(
        "password",
        "secret",
        rf"(?i)(?<![a-z])(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        1,
        4,
    ),
    Part("url_password", "secret", r"://[^\s:/@]*+:(?!\[)([^\s/@]++)(?=@)", 1),
    Part(
        "bare_key",
        "secret",
        r"(?<![\w+/])(?=[\w+/]{32})(?=[\w+/]*[A-Z])(?=[\w+/]*[a-z])(?=[\w+/]*\d)[\w+/]++={0,2}",
    ),
    Part(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_IDENTIFIER_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        1,
        2,
    ),
    Part(
        "login_mail", "identifier", r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++){1,8}"
    ),
    Part(
        "url",
        "endpoint",
        r"""(?<![\w+.-])[A-Za-z][\w+.-]*+://(?:[^\s/@]*+@)?(?!\[)([^\s/?#"',;]++)""",
        1,
    ),
    Part(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:{_ENDPOINT_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        1,
        3,
    ),
    Part(
        "address",
        "endpoint",
        rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?::\d{{2,5}})?(?!\w|\.\d)",
    ),
)
_SCOPE_BREAK = Part(
    "scope", "scope", r"\n[\x20\t\r]*+(?=\n|\[[\w .-]{1,80}\][\x20\t\r]*+\n)"
)
_UTF32_BYTES = 4
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per document with ``doc_id`` and its ``findings``, sorted by start and then by ``PARTS`` order.

    A finding has its ``kind``; ``start`` and exclusive ``end`` of the match in code points; ``value_start``, the offset
    of the sensitive suffix of the match; and whether it is ``linked`` to a complementary part.

    Null and empty texts have no findings. Duplicate rows each get the same result, and ids may be null or non-unique.
    Other columns are ignored, and empty input returns an empty result.

    Args:
        reach: the maximum gap between two complementary parts, in code points.
    """
    finding = struct("kind", "start", "end", "value_start", "linked").alias("finding")
    sorted_findings = sort_array(collect_list(struct("start", "part", finding)))[
        "finding"
    ]
    findings_by_key = (
        _detect_secrets(docs, reach)
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )
    findings = coalesce(
        "findings", array().cast(findings_by_key.schema["findings"].dataType)
    )
    keys = docs.select(document_key().alias("key"))
    return keys.join(findings_by_key, "key", "left").select(
        "key.doc_id", findings.alias("findings")
    )


def redact_secrets(
    docs: DataFrame, reach: int = 200, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the value of each :func:`scan_secrets` finding with a marker, preserving all rows and columns.

    Overlapping values share one marker. An integer ``n_chars`` column is updated to the redacted length. Documents
    without findings are unchanged.
    """
    value_spans = merge_spans(
        _detect_secrets(docs, reach).select(
            "key", col("value_start").alias("start"), "end"
        )
    )
    # A fixed-width encoding makes slicing cheap. Decoding strips one leading BOM, so prepend one to each segment.
    segments = slice_outside_spans(
        encode("row.text", "UTF-32"), col("spans"), _UTF32_BYTES
    )
    decoded = transform(
        segments, lambda segment: decode(concat(lit(_UTF32_BOM), segment), "UTF-32")
    )

    def replace_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
            return row
        return row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )

    row = when(col("spans").isNull(), col("row")).otherwise(
        let(array_join(decoded, marker), replace_text)
    )
    return (
        to_keyed_rows(docs).join(value_spans, "key", "left").select(inline(array(row)))
    )


def _detect_secrets(docs: DataFrame, reach: int) -> DataFrame:
    if reach < 0:
        raise ValueError("reach must not be negative")
    with Workspace() as workspace:
        parts = workspace.store(_locate_candidates(docs))
        flagged = parts.join(
            _find_paired_parts(parts, reach), ["key", "part", "start"], "left"
        ).fillna({"linked": False})
        return materialize(
            flagged.filter(
                col("linked") | ~_lookup_part_attribute("is_weak")
            ).withColumn("kind", _lookup_part_attribute("kind"))
        )


def _lookup_part_attribute(attribute: str, part_index: Column | None = None) -> Column:
    """Look up a :class:`Part` attribute by part index, which defaults to the ``part`` column."""
    values = array(*(lit(getattr(part, attribute)) for part in (*PARTS, _SCOPE_BREAK)))
    return values[col("part") if part_index is None else part_index]


def _extract_matches(text: Column, part: Part) -> Column:
    """Extract the matches of one part, each with ``advance``, its end offset relative to the previous match's end."""

    def build_match_structs(matches: Column) -> Column:
        def to_struct(match: Column, index: Column) -> Column:
            return struct(
                lit((*PARTS, _SCOPE_BREAK).index(part)).alias("part"),
                index.alias("index"),
                (length(match["gap"]) + length(matches[index])).alias("advance"),
                length(matches[index]).alias("length"),
                length(match["value"]).alias("value_length"),
            )

        gaps = F.slice(split(text, part.pattern), 1, size(matches))
        values = (
            regexp_extract_all(text, lit(part.pattern), part.value_group)
            if part.value_group
            else matches
        )
        paired = zip_with(
            gaps,
            values,
            lambda gap, value: struct(gap.alias("gap"), value.alias("value")),
        )
        return when(size(matches) > 0, transform(paired, to_struct)).otherwise(array())

    return let(regexp_extract_all(text, lit(part.pattern), 0), build_match_structs)


def _locate_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets and scope, excluding weak matches contained in a strong match."""
    text = text_or_empty()
    primary_parts = [
        part for part in PARTS if part.role == "secret" or not part.is_weak
    ]
    context_parts = [
        part for part in (*PARTS, _SCOPE_BREAK) if part not in primary_parts
    ]

    def add_context_matches(primary_matches: Column) -> Column:
        has_secret = exists(
            primary_matches,
            lambda match: _lookup_part_attribute("role", match["part"]) == "secret",
        )
        return when(
            has_secret,
            concat(
                primary_matches,
                *(_extract_matches(text, part) for part in context_parts),
            ),
        ).otherwise(primary_matches)

    matches = let(
        concat(*(_extract_matches(text, part) for part in primary_parts)),
        add_context_matches,
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    part_window = (
        Window.partitionBy("key", "part")
        .orderBy("index")
        .rowsBetween(*cumulative_frame)
    )
    doc_window = (
        Window.partitionBy("key")
        .orderBy("start", "part")
        .rowsBetween(*cumulative_frame)
    )
    is_break = _lookup_part_attribute("role") == _SCOPE_BREAK.role
    is_weak = _lookup_part_attribute("is_weak")
    return (
        docs.select(document_key().alias("key"), inline(matches))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(part_window).cast("int"))
        .withColumns(
            {
                "start": col("end") - col("length"),
                "value_start": col("end") - col("value_length"),
            }
        )
        .filter(col("value_length") >= _lookup_part_attribute("min_value"))
        .withColumn("scope", count_if(is_break).over(doc_window))
        .withColumn(
            "certain_until",
            F.max(when(~is_weak, col("end")).otherwise(0)).over(doc_window),
        )
        .filter(~is_break & (~is_weak | (col("end") > col("certain_until"))))
        .select("key", "scope", "part", "start", "end", "value_start")
    )


def _find_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the parts that have a complementary part within ``reach`` code points in the same scope."""
    # Intervals extended by ``reach`` overlap exactly when the parts are in range, and overlapping intervals share a bin.
    bins = sequence(
        floor(col("start") / (reach + 1)), floor((col("end") + reach) / (reach + 1))
    )
    binned = parts.withColumn(
        "is_secret", _lookup_part_attribute("role") == "secret"
    ).withColumn("bin", explode(bins))
    own = binned.alias("own")
    other = binned.alias("other")
    join_conditions = [
        *(
            col(f"own.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "bin")
        ),
        col("own.is_secret") != col("other.is_secret"),
        col("own.start") <= col("other.end") + reach,
        col("other.start") <= col("own.end") + reach,
    ]
    return (
        own.join(other, join_conditions, "left_semi")
        .select("key", "part", "start", lit(True).alias("linked"))
        .distinct()
    )
