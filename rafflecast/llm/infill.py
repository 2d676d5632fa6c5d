"""Fill-in-the-middle training texts, cut and rearranged by piece tables.

A document is a list of pieces, each a range of one of two buffers that never change: its
text, and the three marks. Cutting splits a piece, an arrangement permutes the pieces, and
only writing the output copies text. Restoring finds the pieces in the output and applies
the inverse permutation.

Lengths count code points. Null texts are empty. Empty texts, and those that hold a mark,
stay plain. A null ``doc_id`` draws like an empty one; rows that share one draw alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_MARKS = "".join(MARKS)

#: Order of the parts in the output. Parts 0 to 2 are the marks, 3 to 5 prefix, middle and suffix.
ARRANGEMENTS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}


class Piece(NamedTuple):
    """The characters ``start`` to ``end`` of a buffer."""
    buffer: str
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` characters and the rest."""
        return self._replace(end=self.start + at), self._replace(start=self.start + at)


def written(pieces: list[Piece]) -> str:
    return "".join(p.buffer[p.start:p.end] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the UTF-8 text of all pieces, without joining them."""
    total = hashlib.sha256()
    for p in pieces:
        total.update(p.buffer[p.start:p.end].encode())
    return total.hexdigest()


def arrange(text: str, doc_id: int | None, seed: int = 1, plain_share: int = 10,
            spm_share: int = 20) -> tuple[str, list[Piece]]:
    """The form of a document's training text, and its pieces in output order.

    Cuts and form follow from a hash of ``seed`` and ``doc_id``. About ``plain_share`` percent
    stay as they are; ``spm_share`` percent of the others start with the suffix.
    """
    whole, n = Piece(text, 0, len(text)), len(text)
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, kept, turned = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or kept % 100 >= 100 - plain_share or any(mark in text for mark in MARKS):
        return "plain", [whole]
    first, last = sorted((one % (n + 1), two % (n + 1)))
    prefix, rest = whole.split(first)
    parts = [*(Piece(_MARKS, i, i + 3) for i in (0, 3, 6)), prefix, *rest.split(last - first)]
    form = "spm" if turned % 100 < spm_share else "psm"
    return form, [parts[i] for i in ARRANGEMENTS[form]]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of a training text that make up the original document, in its order."""
    rest = Piece(output, 0, len(output))
    if form not in ARRANGEMENTS:
        return [rest]
    order, parts = ARRANGEMENTS[form], {}
    for part, after in zip(order, (*order[1:], None), strict=True):
        if part < 3:
            size = len(MARKS[part])
        elif after is None:
            size = rest.end - rest.start
        else:
            size = output.index(MARKS[after], rest.start) - rest.start
        parts[part], rest = rest.split(size)
    return [parts[i] for i in (3, 4, 5)]


_FIELDS = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())])


def infill_documents(docs: DataFrame, seed: int = 1, plain_share: int = 10, spm_share: int = 20) -> DataFrame:
    """Training text ``output`` of every document, with its form, part lengths and digest."""
    prepare(docs.sparkSession)

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                text = text.as_py() or ""
                form, pieces = arrange(text, doc_id.as_py(), seed, plain_share, spm_share)
                sizes = [None, None]
                if form != "plain":
                    places = map(ARRANGEMENTS[form].index, (3, 4))
                    sizes = [pieces[i].end - pieces[i].start for i in places]
                rows.append((len(text), form, *sizes, written(pieces), digest(pieces)))
            columns = zip(*rows, strict=True) if rows else [()] * len(_FIELDS)
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], _FIELDS.names)
    return docs.select("doc_id", rearranged(F.col("doc_id"), F.col("text")).alias("made")).select(
        "doc_id", "made.*")


def restored_column(output: Column, form: Column) -> Column:
    """The original ``text`` of a training text and its form, and the text's ``sha256``."""
    @F.arrow_udf("text string, sha256 string")
    def restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            found = [restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(map(written, found), pa.string()),
                                              pa.array(map(digest, found), pa.string())], ["text", "sha256"])
    return restored(output, form)
