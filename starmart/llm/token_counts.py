"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Each batch of documents adds signed rows to a ledger: a new document counts +1 document and its tokens, a
deleted one takes its last count back, and a revised one does both. Totals are sums of the batches'
partial sums, so they never need the texts again. A batch becomes visible by one rename and has no
effect when committed again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of
from starmart.llm.pieces import PieceEncoder
from starmart.session import new_run_path
from starmart.sources import fs

KEYS = ("source", "lang", "tokenizer")
LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, sign int"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokens of every whole text: doc_id, source, lang, tokenizer and tokens.

    The tokenizer is named by its file and by a digest of the model, so a changed model counts as a new version.
    A null text has no tokens; begin and end ids are not counted.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in bounded(batches, "text"):
            tokens = [len(ids) for ids, _ in encoder.encode(texts_of(batch, "text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    found = rows.mapInArrow(counted, "doc_id long, source string, lang string, tokens long")
    return found.withColumn("tokenizer", F.lit(f"{os.path.basename(path)}@{sha256(model).hexdigest()[:12]}"))


class TokenLedger:
    """A folder of committed batches, each with its signed rows and their partial sums."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batches(self) -> list[str]:
        return [f"{self.path}/{name}" for name in fs.list_names(self.spark, self.path) if name.startswith("batch-")]

    def _read(self, part: str, schema: str) -> DataFrame:
        found = [f"{b}/{part}" for b in self.batches()]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Add a batch of counted documents and of ``deleted`` doc_ids; False if ``batch`` is already in.

        A document counted before, in whatever source or language, is revised: its earlier count is taken
        back. Within a batch each row counts, so a doc_id delivered twice at once counts twice, and later
        revisions take both back. Rows without doc_id only ever add.
        """
        if fs.exists(self.spark, f"{self.path}/batch-{batch}"):
            return False
        staging = f"{self.path}/staging-{new_run_path(self.spark, 'x').rsplit('-', 1)[1]}"
        columns = ("doc_id", *KEYS, "tokens")
        counts = counts.select(*columns, F.lit(1).alias("sign"))
        counts.write.parquet(f"{staging}/new")
        counts = self.spark.read.parquet(f"{staging}/new")
        touched = counts.select("doc_id", "tokenizer").distinct()
        if self.batches():
            held = self._read("rows", LEDGER).groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
            back = held.join(touched, ["doc_id", "tokenizer"], "left_semi")
            if deleted is not None:
                gone = held.join(deleted.select("doc_id").distinct(), "doc_id", "left_semi").join(touched, ["doc_id", "tokenizer"], "left_anti")
                back = back.unionByName(gone)
            counts = counts.unionByName(back.withColumn("sign", (-F.col("sign")).cast("int")))
        counts.write.parquet(f"{staging}/done/rows")
        sums = self.spark.read.schema(LEDGER).parquet(f"{staging}/done/rows").groupBy(*KEYS)
        sums = sums.agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("tokens") * F.col("sign")).alias("tokens"))
        sums.write.parquet(f"{staging}/done/totals")
        return fs.rename(self.spark, f"{staging}/done", f"{self.path}/batch-{batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; combinations that fell to zero are gone."""
        sums = self._read("totals", TOTALS).groupBy(*KEYS)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents, delivered to a new ledger in two batches."""
    ledger = TokenLedger(spark, new_run_path(spark, "token-ledger"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    second = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 1, F.lit(False))
    ledger.commit("first", count_tokens(docs.where(~second)))
    ledger.commit("second", count_tokens(docs.where(second)))
    return ledger.totals()
