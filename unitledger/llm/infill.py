"""Rearrange texts for learning to fill in a missing middle.

A text is cut at two places between its units (a word with the white space before it,
or white space at the end) into prefix, middle and suffix. The suffix, or the prefix,
then comes first and the middle last, each behind its mark, so that a model that writes
from left to right sees both sides before the middle.

Where to cut, and whether to cut at all, is drawn from a hash of the document's id, so
reruns agree. The bytes of many texts are moved at once: the borders of the parts tell
by how much the shift changes from there on, a running sum of these differences gives
every byte its new place, and the original is read back from the new places.

NULL is an empty text. Empty texts and those that contain a mark stay plain. A NULL id
draws like an empty one, repeated rows draw alike, and an empty table gives an empty
result. Texts of any length are moved whole, a window of bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.arrow_text import as_texts, pieces, raw

#: Marks of prefix, middle and suffix. In an output, no other place can read like one.
MARKS = ("<P>", "<M>", "<S>")
MARK_BYTES = np.array([list(m.encode()) for m in MARKS], np.uint8)
WIDTH = MARK_BYTES.shape[1]
FORMS = ("plain", "psm", "spm")
#: The parts (0 prefix, 1 middle, 2 suffix) in the order in which each form has them.
ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
WINDOW = 1_000_000


def unit_ends(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where the units of all texts end."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    ends = ~blank
    ends[:-1] &= blank[1:]
    ends[borders[1:][borders[1:] > borders[:-1]] - 1] = True
    return np.flatnonzero(ends) + 1


def moved(size: int, starts: np.ndarray, shifts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Windows over ``size`` bytes with the place that each byte moves to; ``shifts[i]`` holds from ``starts[i]`` on."""
    differences = np.diff(shifts, prepend=0)
    shift = 0
    for at in range(0, size, WINDOW):
        to = min(at + WINDOW, size)
        first, last = np.searchsorted(starts, (at, to))
        steps = np.zeros(to - at, np.int64)
        np.add.at(steps, starts[first:last] - at, differences[first:last])
        steps[0] += shift
        places = np.cumsum(steps)
        shift = places[-1]
        yield slice(at, to), places + np.arange(at, to)


def arranged(texts: pa.Array, draws: np.ndarray, forms: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Rearranged texts, their numbers of units, and the lengths of prefix and middle in characters.

    ``draws`` holds two numbers for each text: modulo its cutting places, they say where to cut.
    """
    data, borders = raw(texts)
    ends = unit_ends(data, borders)
    before = np.searchsorted(ends, borders, "right")
    units = np.diff(before)
    cuts = np.sort(draws % (units + 1)[:, None], axis=1)
    cuts = np.where(cuts > 0, np.append(0, ends)[before[:-1, None] + cuts], borders[:-1, None])
    starts = np.column_stack([borders[:-1], cuts])
    sizes = np.diff(np.column_stack([starts, borders[1:]]), axis=1)

    order, marked = ORDERS[forms], WIDTH * (forms > 0)
    in_order = np.take_along_axis(sizes, order, 1)
    places = np.empty_like(starts)
    np.put_along_axis(places, order, np.cumsum(in_order + marked[:, None], axis=1) - in_order, 1)
    new_borders = borders + np.append(0, np.cumsum(3 * marked))
    places += new_borders[:-1, None]

    out = np.empty(new_borders[-1], np.uint8)
    for window, to in moved(len(data), starts.ravel(), (places - starts).ravel()):
        out[to] = data[window]
    out[places[forms > 0][:, :, None] - WIDTH + np.arange(WIDTH)] = MARK_BYTES
    characters = np.append(0, np.cumsum(data & 0xC0 != 0x80, dtype=np.int32))
    return as_texts(out, new_borders), units, np.diff(characters[np.column_stack([starts, borders[1:]])], axis=1)[:, :2]


def rebuilt(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts, from rearranged ones and their forms."""
    data, borders = raw(outputs)
    cut = forms > 0
    at = np.repeat(borders[:-1, None], 3, axis=1)  # where prefix, middle and suffix begin; plain texts are all suffix
    for part, mark in enumerate(MARK_BYTES):
        hits = np.flatnonzero(np.logical_and.reduce([data[i : len(data) - WIDTH + 1 + i] == c for i, c in enumerate(mark)])) if cut.any() else np.empty(0, int)
        at[cut, part] = hits[np.searchsorted(hits, borders[:-1][cut])] + WIDTH
    order = ORDERS[forms]
    in_order = np.take_along_axis(at, order, 1)
    after = np.column_stack([in_order[:, 1:] - WIDTH * cut[:, None], borders[1:]])
    sizes = np.empty_like(at)
    np.put_along_axis(sizes, order, after - in_order, 1)
    old_borders = borders - np.append(0, np.cumsum(3 * WIDTH * cut))
    starts = old_borders[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    text = np.empty(old_borders[-1], np.uint8)
    for window, source in moved(len(text), starts.ravel(), (at - starts).ravel()):
        text[window] = data[source]
    return as_texts(text, old_borders)


def drawn(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2^32 that only the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, wanted: pa.Array) -> pa.Array:
    """struct(n, form, prefix_chars, middle_chars, output) of each text; ``wanted`` forms give way to plain where a text cannot be cut."""
    draws = np.column_stack([first.to_numpy(), second.to_numpy()])
    done = []
    for at, piece in pieces(texts):
        plain = pc.equal(pc.binary_length(piece), 0)
        for mark in MARKS:
            plain = pc.or_(plain, pc.match_substring(piece, mark))
        forms = np.where(plain.to_numpy(zero_copy_only=False), 0, wanted.slice(at, len(piece)).to_numpy())
        output, units, chars = arranged(piece, draws[at : at + len(piece)], forms)
        lengths = [pa.array(chars[:, i], mask=forms == 0) for i in range(2)]
        done.append(pa.StructArray.from_arrays([pa.array(units), pa.array(FORMS).take(pa.array(forms)), *lengths, output], names=["n", "form", "prefix_chars", "middle_chars", "output"]))
    return pa.concat_arrays(done)


def read_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    numbers = pc.index_in(forms, pa.array(FORMS)).to_numpy()
    return pa.concat_arrays([rebuilt(piece, numbers[at : at + len(piece)]) for at, piece in pieces(outputs)])


def original(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    return F.arrow_udf(read_back, "string")(output, form)


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Every document as ``row``, with its units ``n``, its ``form`` and the new text ``output``.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent begin with the suffix.
    ``prefix_chars`` and ``middle_chars`` are NULL for plain texts.
    """
    h = drawn(F.col("row.doc_id"), seed)
    form = F.when(h[2] % 100 >= percent, 0).when(h[3] % 100 < suffix_first, 2).otherwise(1)
    made = F.arrow_udf(rearranged, "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")(F.col("row.text").cast("string"), h[0], h[1], form)
    return docs.select(F.struct("*").alias("row")).select("row", made.alias("new")).select("row", "new.*")
