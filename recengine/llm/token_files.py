"""Write a corpus as token ids in Arrow files of equal-length sequences, and read it back.

All documents, in the order of doc_id and each closed by an end id, form one stream of ids. Every
task writes its stretch of the stream as an Arrow file whose batches hold fixed-size lists: the
ids of a sequence and a mask that is false on padding, which only a file's last sequence has. A
trainer can map such a file into memory and take any sequence without copying or decoding. Beside
it lies a second file with each document's place in the stretch.

Files get new names in each attempt and are found through the returned manifest, so that a task
that is run again, or twice, does no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recengine.llm.text import byte_characters, pieces

ENCODED_BYTES = 4 << 20

# Words and marks whose ids a task keeps at hand.
REMEMBERED = 200_000

SEQUENCES_AT_ONCE = 512

MANIFEST = "part int, name string, n_documents long, n_ids long"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class Encoder:
    """Encodes texts word by word, for lower-casing byte-level tokenizers that drop white space.

    Such a tokenizer never joins what white space separates, so each different word needs encoding
    once. It also parts letters from marks. A word of Latin letters with marks after it, but for
    apostrophes and the marks of special tokens, goes to the tokenizer's model directly, letters
    and marks apart; all other words take the tokenizer's whole way. The ids are the same.
    """

    _SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-&(-/:;=?@[-`{}~]*)")

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32)
        self.end = np.array([end_id], self.kind).tobytes()
        model = self.tokenizer.model
        byte_level = dict(enumerate(byte_characters()))

        @lru_cache(REMEMBERED)
        def part(characters: str) -> bytes:
            spelled = characters.encode().decode("latin-1").translate(byte_level)
            return np.array([token.id for token in model.tokenize(spelled)], self.kind).tobytes()

        self.part = part

    def word(self, word: str) -> bytes:
        simple = self._SIMPLE.fullmatch(word)
        if simple:
            letters, marks = simple.groups()
            return (self.part(letters.lower()) if letters else b"") + (self.part(marks) if marks else b"")
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id after it, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        found = [*map(self.word, coded.dictionary.to_pylist()), self.end]
        sizes = np.array([len(f) for f in found]) // self.kind.itemsize
        starts = np.cumsum(sizes) - sizes
        per_text = pc.list_value_length(words).to_numpy()
        # An extra word after each text stands for its end.
        word = np.insert(coded.indices.to_numpy(), np.cumsum(per_text), len(found) - 1)
        counts = sizes[word]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(found), self.kind)
        ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[word] - ends + counts, counts)]
        return ids, np.diff(np.append(0, ends[np.cumsum(per_text + 1) - 1]))


def _write(folder: str, definition: str, length: int, end_id: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, end_id)
        kind = encoder.kind
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        held, n_held, n_documents, n_ids = [], 0, 0, 0

        def sequences(ids: np.ndarray, used: int) -> pa.RecordBatch:
            lists = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
            return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x, length) for x in lists], schema=schema)

        with (
            store.open_output_stream(f"{path}/{name}.arrow") as id_stream,
            pa.ipc.new_file(id_stream, schema) as id_file,
            store.open_output_stream(f"{path}/{name}.documents.arrow") as document_stream,
            pa.ipc.new_file(document_stream, _DOCUMENTS) as document_file,
        ):
            for piece in pieces(batches, "text", ENCODED_BYTES):
                ids, sizes = encoder.texts(piece.column("text"))
                document_file.write_batch(pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes)], schema=_DOCUMENTS))
                n_documents, n_ids = n_documents + len(sizes), n_ids + len(ids)
                held.append(ids)
                n_held += len(ids)
                if n_held >= length * SEQUENCES_AT_ONCE:
                    ids = np.concatenate(held)
                    whole = len(ids) // length * length
                    id_file.write_batch(sequences(ids[:whole], whole))
                    held, n_held = [ids[whole:]], len(ids) - whole
            if n_held:
                ids = np.concatenate(held)
                id_file.write_batch(sequences(np.append(ids, np.zeros(-len(ids) % length, kind)), len(ids)))
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_documents": n_documents, "n_ids": n_ids}], pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]))

    return write


def write_tokens(
    documents: DataFrame, definition: str, folder: str, end_id: int, length: int = 2048, order: Column | None = None
) -> DataFrame:
    """Encode all texts and write them to ``folder``, which all executors reach; return the manifest.

    ``definition`` is the content of a tokenizer's JSON file. Null texts are empty and have an end
    id alone. Documents are written in ascending doc_id, those without one first; rows that repeat
    a doc_id are all written, in the order of their texts. Another ``order`` can be given, such as
    random numbers, so that a model doesn't meet copies and sources one after another. The manifest (part, name, n_documents,
    n_ids) lists the files in that order by part.
    """
    return (
        documents.select(F.col("doc_id").cast("long"), "text", (F.col("doc_id").cast("long") if order is None else order).alias("place"))
        .repartitionByRange("place")
        .sortWithinPartitions("place", "text")
        .mapInArrow(_write(folder, definition, length, end_id), MANIFEST)
        .checkpoint()
    )


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document as the files hold it: doc_id, start, n_tokens, ids_crc32.

    Start counts the ids of all documents before it in the corpus. The checksum is taken over the
    document's ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['name']}.documents.arrow") as file:
                    listed = pa.ipc.open_file(file).read_all()
                sizes = listed.column("n_tokens").to_numpy()
                ends = np.cumsum(sizes)
                sums, document, checksum, missing = np.zeros(len(sizes), np.int64), 0, 0, sizes[0] if len(sizes) else 0
                with store.open_input_file(f"{path}/{row['name']}.arrow") as file:
                    reader = pa.ipc.open_file(file)
                    for number in range(reader.num_record_batches):
                        sequences = reader.get_batch(number)
                        ids = sequences.column("ids").flatten().to_numpy()
                        ids = ids[sequences.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4")
                        while len(ids):
                            taken, ids = ids[:missing], ids[missing:]
                            checksum, missing = crc32(taken, checksum), missing - len(taken)
                            if missing == 0:
                                sums[document] = checksum
                                document, checksum = document + 1, 0
                                missing = sizes[document] if document < len(sizes) else 0
                columns = [listed.column("doc_id").combine_chunks(), pa.array(ends - sizes + row["before"]), pa.array(sizes), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = manifest.withColumn("before", before)
    return parts.repartition(max(1, manifest.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
