"""Secret scans: find credential candidates in text and judge them by who else has them.

Patterns find candidates and their exact positions. Corpus-wide, each candidate's hash is
counted by distinct texts and distinct owners: a value that many texts of many owners hold is a copied example,
one that few hold looks live. Everything runs as DataFrame expressions.

Positions come from two views of the same pattern: the matches and the gaps between them. Their
lengths, added up, place every match in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import lookup_join, table


@dataclass(frozen=True)
class SecretKind:
    """``group`` of ``pattern`` is the secret; matches whose secret has fewer than ``min_chars`` are dropped.

    A kind with a ``sign`` may also match harmless values: they can be live only if the sign stands in the text just before.
    """

    name: str
    pattern: str
    group: int
    min_chars: int
    sign: str = ""


KINDS = (
    SecretKind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretKind("hex", r"[0-9a-f]{16,}", 0, 16, "(?i)(key|secret|token|passw|pwd|auth|credential)"),
)
SIGN_CHARS = 24
BLOCK_MATCHES = 128
MAX_LIVE_DOCS = 10
MAX_LIVE_OWNERS = 5
MIN_DISTINCT_CHARS = 6
REDACTED = "[secret]"


def _spans(text: Column, rank: int, kind: SecretKind) -> Column:
    """Matches of one kind as structs (start, rank, end, secret), in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else matches
    parts = F.arrays_zip(
        F.slice(F.split(text, kind.pattern), 1, F.size(matches)).alias("gap"), matches.alias("match"), secrets.alias("secret")
    )
    fields = "struct<start:int,rank:int,end:int,secret:string,signed:boolean>"

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        signed = F.regexp_like(F.right(part["gap"], F.lit(SIGN_CHARS)), F.lit(kind.sign)) if kind.sign else F.lit(True)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["secret"].alias("secret"), signed.alias("signed")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place_all(parts: Column) -> Column:
        def place_block(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{fields}>").alias("spans"))
            block = F.aggregate(F.slice(parts, first, BLOCK_MATCHES), start, place)
            return F.struct(block["at"].alias("at"), F.concat(done["blocks"], F.array(block["spans"])).alias("blocks"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{fields}>>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
        return F.aggregate(firsts, start, place_block, lambda done: F.flatten(done["blocks"]))

    # Lists grow by copying, so they are grown in blocks, and the matches are bound to a name, so that blocks do not search again:
    # a text with many matches takes time in proportion.
    placed = F.transform(F.array(parts), place_all)[0]
    kept = F.filter(placed, lambda s: F.length(s["secret"]) >= kind.min_chars)
    return F.when(F.size(matches) > 0, kept).otherwise(F.array().cast(f"array<{fields}>"))


def find_candidates(text: Column, kinds: tuple[SecretKind, ...] = KINDS) -> Column:
    """All candidates in a text by start, then kind: structs of start, end, kind, secret_start, varied and sha256.

    Matches of one kind are leftmost and do not overlap; those of different kinds may. The secret is the
    end of its match and only its hash is kept. ``varied`` is false for values of few
    different characters, such as a row of x, and for those that lack the sign their kind asks for, such as a checksum. A null text has no candidates.
    """
    names = F.array(*[F.lit(k.name) for k in kinds])
    found = F.array_sort(F.concat(*[_spans(F.coalesce(text, F.lit("")), i, k) for i, k in enumerate(kinds)]))
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.element_at(names, s["rank"] + 1).alias("kind"),
            (s["end"] - F.length(s["secret"])).alias("secret_start"),
            (s["signed"] & (F.size(F.array_distinct(F.split(s["secret"], ""))) >= MIN_DISTINCT_CHARS)).alias("varied"),
            F.sha2(s["secret"], 256).alias("sha256"),
        ),
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    kinds: tuple[SecretKind, ...] = KINDS,
    max_live_docs: int = MAX_LIVE_DOCS,
    max_live_owners: int = MAX_LIVE_OWNERS,
) -> DataFrame:
    """Returns ``id_col`` and ``spans`` for each row of ``docs``: its candidates with their ownership.

    A span has ``start``, ``end``, ``kind``, ``secret_start``, ``n_docs`` and ``n_owners`` (distinct texts and
    owners that hold the value anywhere in ``docs``) and ``live``: a varied value, unless over ``max_live_docs``
    texts and over ``max_live_owners`` owners hold it. Copies of one text count once, for one of their owners, so
    copying a document elsewhere does not make its credentials examples. Unknown owners are not counted. Rows that
    repeat an id are scanned each. Documents without candidates, null texts included, have an empty array.
    """
    found = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(owner_col).cast("string").alias("owner"),
            F.xxhash64(text_col).alias("copy"),
            find_candidates(F.col(text_col), kinds).alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "secret-candidates",
    )
    each = found.select("row", "id", "owner", "copy", F.explode_outer("spans").alias("span")).withColumn("sha256", F.col("span.sha256"))
    # The owner that a text counts for is drawn by hash, so that texts which all owners share are spread over them.
    drawn = F.when(F.col("owner").isNotNull(), F.struct(F.xxhash64("copy", "owner").alias("draw"), "owner"))
    owned = (
        each.where(F.col("sha256").isNotNull())
        .groupBy("sha256", "copy")
        .agg(F.min(drawn)["owner"].alias("owner"))
        .groupBy("sha256")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.countDistinct("owner").alias("n_owners"))
    )
    live = F.col("span.varied") & ((F.col("n_docs") <= max_live_docs) | (F.col("n_owners") <= max_live_owners))
    rank = F.array_position(F.array(*[F.lit(k.name) for k in kinds]), F.col("span.kind"))
    judged = F.struct(
        "span.start", rank.alias("rank"), "span.kind", "span.end", "span.secret_start", "n_docs", "n_owners", live.alias("live")
    )
    return (
        lookup_join(each, owned, "sha256", "row")
        .withColumn("judged", F.when(F.col("span").isNotNull(), judged))
        .groupBy("row", "id")
        .agg(F.collect_list("judged").alias("spans"))
        .select(F.col("id").alias(id_col), F.array_sort("spans").alias("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with the secret of each live span replaced by a mark; overlapping secrets share one mark."""

    def cut(done: Column, span: Column) -> Column:
        gap = span["secret_start"] - done["at"]
        kept = F.when(gap >= 0, F.concat(done["out"], F.substring(text, done["at"] + 1, gap), F.lit(REDACTED)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), kept.otherwise(done["out"]).alias("out"))

    def secret(span: Column) -> Column:
        return F.struct(span["secret_start"].alias("secret_start"), span["end"].alias("end"))

    live = F.array_sort(F.transform(F.filter(spans, lambda s: s["live"]), secret))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(live, start, cut, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def _listed(spans: Column, kind: str | None = None, start: str = "start") -> Column:
    """Spans as structs of start, rank and text ``kind:start:end``; a given ``kind`` ranks after all others."""
    rank = (lambda s: s["rank"]) if kind is None else (lambda s: F.lit(len(KINDS) + 1).cast("long"))
    name = (lambda s: s["kind"]) if kind is None else (lambda s: F.lit(kind))
    return F.transform(
        spans,
        lambda s: F.struct(
            s[start].alias("start"),
            rank(s).alias("rank"),
            F.concat_ws(":", name(s), s[start].cast("string"), s["end"].cast("string")).alias("text"),
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and positions by kind, with the live-looking values marked besides."""
    scanned = scan_secrets(table(spark, data_dir, "documents"))
    spans = F.col("spans")
    live = F.filter(spans, lambda s: s["live"])

    def count(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    def joined(listed: Column) -> Column:
        return F.array_join(F.transform(listed, lambda s: s["text"]), ",")

    return scanned.select(
        "doc_id",
        *[count(k.name) for k in KINDS],
        F.sha2(joined(_listed(spans)), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(_listed(spans), F.array_distinct(_listed(live, "live", "secret_start"))))).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
    )
