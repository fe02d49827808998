"""Token ids as flat binary files that training jobs can map into memory.

A data set is a folder of file groups.  ``<name>.ids`` holds the ids of many
documents one after another as unsigned 16-bit integers (32-bit where the
vocabulary needs them), ``<name>.offsets`` the 64-bit position of each
document's first id and the end, ``<name>.docs`` the documents' 64-bit ids; all
little-endian.  ``index`` is a Parquet table with a row per file group.  Groups
follow each other in ascending document id, and a group's place in the whole
data set is the sum of the sizes before it.

Each task attempt writes under a name of its own, and only names that reach the
index count, so a lost or repeated task leaves nothing behind that is read.

Defined results: null text is an empty document, which still has its end id; a
null document id sorts first and is stored as the smallest 64-bit integer;
repeated rows are written each for itself; an empty table gives an empty index.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.llm.tokens import encode_texts, encoder
from logmend.session import work_dir
from logmend.sources.tables import read_table

NO_ID = -2**63
END_ID = 1
# Ids handed back to Spark in one batch.
BATCH_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into ``folder``, a new
    folder on storage that all executors share (a path or a URI)."""
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        width = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        name, ids, docs_seen, sizes = f"part-{uuid.uuid4().hex}", None, [], []
        for batch in batches:
            if ids is None:
                store.create_dir(root, recursive=True)
                ids = store.open_output_stream(f"{root}/{name}.ids")
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, encoded in zip(doc_ids, encode_texts(texts, tokenizer, end_id)):
                tokens = np.frombuffer(encoded, "<u4")
                ids.write(tokens.astype(width).tobytes())
                docs_seen.append(NO_ID if doc_id is None else doc_id)
                sizes.append(len(tokens))
        if ids is None:
            return
        ids.close()
        for kind, values in (("offsets", np.cumsum([0, *sizes])), ("docs", np.array(docs_seen))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "name": [name], "first_id": [docs_seen[0]], "n_docs": [len(sizes)],
            "n_tokens": [int(sum(sizes))], "width": [int(width[-1])]})

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, "name string, first_id long, n_docs long, n_tokens long, width long")
     .write.parquet(f"{folder.rstrip('/')}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``folder``: its
    position in the whole data set and its ids as little-endian unsigned 32-bit
    integers."""
    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for batch in batches:
            for g in batch.to_pylist():
                def opened(kind):
                    path = f"{root}/{g['name']}.{kind}"
                    return pa.memory_map(path) if local else store.open_input_file(path)

                offsets = np.frombuffer(opened("offsets").read(), "<i8")
                doc_ids = np.frombuffer(opened("docs").read(), "<i8")
                width, ids, a = g["width"], opened("ids"), 0
                while a < len(doc_ids):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BATCH_TOKENS, "right")) - 1)
                    at = offsets[a:b + 1]
                    raw = ids.read_at(int(at[-1] - at[0]) * width, int(at[0]) * width)
                    tokens = np.frombuffer(raw, f"<u{width}").astype("<u4")
                    ends = ((at - at[0]) * 4).astype("<i4")
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[a:b], mask=doc_ids[a:b] == NO_ID),
                        pa.array(at[:-1] + g["base"]), pa.array(np.diff(at)),
                        pa.Array.from_buffers(pa.binary(), b - a, [
                            None, pa.py_buffer(ends), pa.py_buffer(tokens)])],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    a = b

    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    based = index.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return based.repartition(max(1, index.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return, from those files, each
    document's position, length and a checksum of its ids."""
    folder = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
