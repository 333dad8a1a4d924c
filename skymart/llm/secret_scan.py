"""Secrets in texts, judged by how many owners share them over the whole corpus.

Every text is scanned for three kinds that count on sight (`BASE_KINDS`) and for looser kinds
(`MORE_KINDS`) that also match harmless text. The value of each match is hashed, and each hash is
aggregated over the corpus by the distinct repositories and owners it occurs with. A value that many
owners share is a copied example; one that stays with a few owners and looks random is a live
credential. Matches of the looser kinds are reported only when they are live.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import map_texts, read_table, stored, text_digest, whole_text

#: Kind, pattern, the group that holds the value, and the value's least length.
BASE_KINDS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
MORE_KINDS = (
    ("bearer", re.compile(r"(?:Bearer|Basic)\x20+([A-Za-z0-9+/_.=-]+)"), 1, 16),
    ("prefixed", re.compile(r"\b(?:gh[opsu]|sk|pk|rk|xox[abprs])[_-][A-Za-z0-9_-]+"), 0, 20),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    ("url_login", re.compile(r"://[^\s/:@]+:([^\s/:@]+)@"), 1, 6),
)
KIND_PLACE = {kind[0]: place for place, kind in enumerate((*BASE_KINDS, *MORE_KINDS))}

#: Text that must occur, in lower case, for a kind to match; looking for it first is much faster.
HINTS = {
    "assign": (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey"),
    "access": (b"akia",),
    "bearer": (b"bearer", b"basic"),
    "prefixed": (b"gh", b"sk", b"pk", b"rk", b"xox"),
    "web_token": (b"eyj",),
    "url_login": (b"://",),
}
HEX_DIGITS = bytes(b"0"[0] if chr(c) in "0123456789abcdef" else b" "[0] for c in range(256))

SPAN = "struct<kind: string, start: int, stop: int, value: binary, random: boolean>"


def looks_random(value: str) -> bool:
    """Whether the value's characters are spread as in a generated key: over 2.5 bits for each."""
    counts, n = Counter(value).values(), len(value)
    return -sum(c / n * log2(c / n) for c in counts) > 2.5


def scan_text(text: bytes) -> tuple[list[dict] | None]:
    """All matches of one text, by start and then by kind; None when there are none."""
    found, body, low = [], None, text.lower()
    for kind, pattern, group, least in (*BASE_KINDS, *MORE_KINDS):
        if kind == "hex":
            if b"0" * least not in text.translate(HEX_DIGITS):
                continue
        elif not any(hint in low for hint in HINTS[kind]):
            continue
        body = text.decode() if body is None else body
        for match in pattern.finditer(body):
            value = match[group]
            if len(value) >= least:
                digest = hashlib.sha256(value.encode()).digest()
                found.append((match.start(), KIND_PLACE[kind], match.end(), kind, digest, looks_random(value)))
    if not found:
        return (None,)
    return ([dict(kind=k, start=a, stop=b, value=v, random=r) for a, _, b, k, v, r in sorted(found)],)


def span_text(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def value_owners(spans: DataFrame, max_owners: int) -> DataFrame:
    """For each secret value of `spans`: its distinct repositories, owners and texts, and whether it looks live.

    A value is a copied example when more than `max_owners` owners have it and it stands in more than as many
    texts. One text that many have copied says nothing about the secrets in it.
    """
    values = spans.groupBy("value", "owner", "repository", "text_sha256").agg(F.max("random").alias("random"))
    return (
        values.groupBy("value")
        .agg(
            F.countDistinct("repository").alias("repositories"),
            F.countDistinct("owner").alias("owners"),
            F.countDistinct("text_sha256").alias("texts"),
            F.max("random").alias("random"),
        )
        .withColumn("live", F.col("random") & (F.least("owners", "texts") <= max_owners))
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_columns: Sequence[str] = ("source", "lang"),
    max_owners: int = 2,
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `text_sha256` and `secrets`, the matches in order.

    Each match has its kind, start and stop in code points, its value's SHA-256, the distinct repositories,
    owners and texts of that value over all rows, and `live` (see `value_owners`). A null text has no
    matches; a null owner or repository counts as one of its own. Repeated rows get equal results, and an
    empty table gives an empty result.
    """
    repository = F.to_json(F.struct(*(F.col(c) for c in repository_columns)))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        text_digest(whole_text(text_column)).alias("text_sha256"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        repository.alias("repository"),
        whole_text(text_column).alias("text"),
    )
    scanned = stored(map_texts(rows, scan_text, f"found array<{SPAN}>"), "secret_scan")
    found = scanned.where("found IS NOT NULL")
    once = found.groupBy("text_sha256", "owner", "repository").agg(F.first("found").alias("found"))
    spans = once.select("text_sha256", "owner", "repository", F.explode("found").alias("span"))
    owners = value_owners(spans.select("text_sha256", "owner", "repository", "span.value", "span.random"), max_owners)
    # The same text has the same matches wherever it occurs, so each text is judged once.
    texts = spans.select("text_sha256", "span.kind", "span.start", "span.stop", "span.value").distinct()
    places = F.create_map(*(F.lit(x) for pair in KIND_PLACE.items() for x in pair))
    match = F.struct(
        "start", places[F.col("kind")].alias("place"), "kind", "stop", "value", "repositories", "owners", "texts", "live"
    )
    judged = texts.join(owners, "value").groupBy("text_sha256").agg(F.sort_array(F.collect_list(match)).alias("secrets"))
    known = [kind[0] for kind in BASE_KINDS]
    judged = judged.select(
        F.col("text_sha256").alias("key"),
        F.filter("secrets", lambda s: s["kind"].isin(known) | s["live"]).alias("secrets"),
    )
    # Only texts with a match are joined; the many without one would all share a missing key.
    none = F.array().cast(judged.schema["secrets"].dataType)
    clean = scanned.where("found IS NULL").select("doc_id", "text_sha256", none.alias("secrets"))
    dirty = found.join(judged, found["text_sha256"] == judged["key"], "left")
    return clean.union(dirty.select("doc_id", "text_sha256", F.coalesce("secrets", none).alias("secrets")))


def mask_live_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "<secret>", **options
) -> DataFrame:
    """`docs` with every live secret in its texts replaced by `mark`; copied examples and all rows stay.

    Takes the options of `find_secrets`. A column `n_chars`, when there is one, is set to the new length. Null
    texts stay null, repeated rows are masked alike, and an empty table gives an empty result.
    """
    live = F.filter("secrets", lambda s: s["live"])
    texts = find_secrets(docs, id_column, text_column, **options).select("text_sha256", live.alias("live"))
    texts = texts.where(F.size("live") > 0).dropDuplicates(["text_sha256"])
    spans = F.transform("live", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
    texts = texts.select(F.col("text_sha256").alias("__key"), spans.alias("__spans"))
    found = docs.join(texts, text_digest(whole_text(text_column)) == F.col("__key"), "left")
    place, columns = docs.columns.index(text_column), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(len(columns)).to_pylist()
            texts = [t.as_py() if s is None else masked(t.as_py(), s, mark) for t, s in zip(batch.column(place), spans)]
            arrays = batch.columns[: len(columns)]
            arrays[place] = pa.array(texts, arrays[place].type)
            if "n_chars" in columns:
                at = columns.index("n_chars")
                lengths = [old.as_py() if s is None else len(t) for old, t, s in zip(arrays[at], texts, spans)]
                arrays[at] = pa.array(lengths, arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return found.drop("__key").mapInArrow(run, docs.schema)


def masked(text: str, spans: Sequence[dict], mark: str) -> str:
    """`text` with `mark` in place of the spans, which are in order of their starts and may overlap."""
    parts, done = [], 0
    for span in spans:
        if span["stop"] > done:
            if span["start"] >= done:
                parts += [text[done : span["start"]], mark]
            done = span["stop"]
    return "".join([*parts, text[done:]])


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda secret: secret["kind"] == kind


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the three basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    known = [kind[0] for kind in BASE_KINDS]
    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in known]
    base = span_text(F.filter("secrets", lambda s: s["kind"].isin(known)))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(base, 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
