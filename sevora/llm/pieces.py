"""SentencePiece encoding and decoding through a table of distinct marked words.

When no piece of a model holds a white-space marker after another character,
no merge crosses the start of a word, so the segmentation of a text is that of
its marked words one after another.  Each task segments every distinct marked
word once and puts ids and surfaces back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import python_ready, read_table, spare_memory

MARKER = "▁"
#: A task starts its table of distinct words anew beyond this many entries.
TABLE_ENTRIES = 200_000
#: Texts that are encoded at once.
TEXTS_AT_ONCE = 500


def load_model(path: str) -> bytes:
    """Read a model file; refuse one whose pieces cross white-space markers."""
    with open(path, "rb") as file:
        model = file.read()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARKER in sp.id_to_piece(i).lstrip(MARKER) for i in range(len(sp))):
        raise ValueError("pieces of this model cross white-space markers")
    return model


class PieceTable:
    """Ids and surfaces of the distinct marked words met so far."""

    def __init__(self, model: bytes):
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lead = self.sp.encode("a")
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids: list[pa.Array] = []
        self.surfaces: list[pa.Array] = []

    def rows(self, words: list[str]) -> np.ndarray:
        """Table rows of marked words (each starts with a space, its marker)."""
        if len(self.row) > TABLE_ENTRIES:
            self._clear()
        new = [w for w in words if w not in self.row]
        if new:
            # behind another word, a marked word keeps its own marker and spaces
            behind = self.sp.encode(["a" + w for w in new], num_threads=1)
            ids = [i[len(self.lead):] for i in behind]
            surfaces = [s[1:] for s in self.sp.decode(behind, num_threads=1)]
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
            self.ids.append(pa.array(ids, pa.large_list(pa.int32())))
            self.surfaces.append(pa.array(surfaces, pa.large_string()))
            if len(self.ids) > 1:
                self.ids = [pa.concat_arrays(self.ids)]
                self.surfaces = [pa.concat_arrays(self.surfaces)]
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids with the end id, and the decoded texts."""
        marked = [self.sp.normalize(t).replace(MARKER, " ") for t in texts]
        joined = pa.array(marked, pa.large_string())
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[:len(marked) + 1]
        data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[:bounds[-1]]
        start = data == 0x20
        start[1:] &= data[:-1] != 0x20
        start[bounds[:-1][np.diff(bounds) > 0]] = True
        begins = np.flatnonzero(start)
        chunks = pa.LargeStringArray.from_buffers(
            len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data))
        coded = chunks.dictionary_encode()
        at = pa.array(self.rows(coded.dictionary.to_pylist())[coded.indices.to_numpy()])
        first = np.searchsorted(begins, bounds)

        ids = self.ids[0].take(at) if self.ids else pa.array([], pa.large_list(pa.int32()))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])[first]
        flat = np.insert(ids.flatten().to_numpy(), ends[1:], self.sp.eos_id()).astype(np.int32)
        with_end = pa.LargeListArray.from_arrays(pa.array(ends + np.arange(len(ends))), pa.array(flat))

        surfaces = self.surfaces[0].take(at) if self.surfaces else pa.array([], pa.large_string())
        cuts = np.frombuffer(surfaces.buffers()[1], np.int64)[first] if len(surfaces) else first
        body = np.frombuffer(surfaces.buffers()[2] or b"", np.uint8)
        filled = np.diff(cuts) > 0
        keep = np.ones(cuts[-1], bool)
        keep[cuts[:-1][filled]] = False  # the marker that every text gets in front
        decoded = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer((cuts - np.concatenate([[0], np.cumsum(filled)])).astype(np.int64)),
            pa.py_buffer(body[:cuts[-1]][keep]))
        blank = np.array([bool(m) and not m.strip(" ") for m in marked], bool)
        if blank.any():  # the library decodes texts of spaces alone in its own way
            own = [self.sp.decode(with_end[int(i)].as_py()) for i in np.flatnonzero(blank)]
            decoded = pc.replace_with_mask(decoded, pa.array(blank), pa.array(own, pa.large_string()))
        return with_end, decoded


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text with an end id and decode it again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``, one row per input
    row, repeated rows included.  A null or empty text has the end id only.
    """
    model = load_model(model_path)
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spare_memory()
        table = PieceTable(model)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids, decoded = table.encode(part.column(1).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids.cast(pa.list_(pa.int32())), decoded.cast(pa.string())],
                    ["doc_id", "ids", "decoded"])
                del ids, decoded
                spare_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_texts(read_table(spark, folder, "documents"), default_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
