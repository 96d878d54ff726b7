"""Document fingerprints from closed syncmers.

A k-mer, here four consecutive units, is a closed syncmer if the smallest of its
inner parts, by hash, lies at its first or last place. That depends on the k-mer
alone and not on the text around it, so a passage gives the same anchors wherever
it stands, and an edit only changes the anchors it touches (Edgar, "Syncmers are
more sensitive than minimizers", 2021).

A unit is a word, or eight characters of a longer one; letters of scripts without
upper and lower case, many of which don't space words, are units by themselves. What
lies before a text counts as the smallest of all units, so the first three k-mers
that reach into the text are always anchors and short texts have some too.

A fingerprint holds all anchors of a text with their places, repeats included. Two
fingerprints are compared by the anchors that both have, first with first, second with
second where one repeats. Each counts in full if it stands at the same rank among them
in both texts, and the less the further it moved (Spearman's footrule). So the likeness
of two texts doesn't depend on their length, and takes no more than sorting their anchors.

Only Spark's own functions touch the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 4
UNIT = r"\p{Lo}\p{M}*|[^\s\p{Lo}]{1,8}"
BEFORE_TEXT = -(1 << 63)
#: Places and ranks take the lower bits of a number, what it is sorted by first the others.
PLACE_BITS = 31
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: array of struct (place, hash), ``place`` the last unit's number from 0.

    A text without units has one anchor, its hash as a whole.
    """
    def closed(units: Column) -> Column:
        unit = lambda i, ahead: F.get(units, i + ahead)
        mers = F.filter(F.sequence(F.lit(0), F.size(units) - K), lambda i: F.least(
            unit(i, 0), unit(i, K - 1)) <= F.least(*[unit(i, n) for n in range(1, K - 1)]))
        found = F.transform(mers, lambda i: F.struct(i.alias("place"), F.shiftrightunsigned(F.xxhash64(
            *[unit(i, n) for n in range(K)]), 32).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("place"), F.shiftrightunsigned(F.xxhash64(text), 32).alias("hash")))
        return F.when(F.size(units) >= K, found).otherwise(whole)

    units = F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u))
    return _let(F.concat(F.array_repeat(F.lit(BEFORE_TEXT), K - 1), units), closed)


def fingerprint_text(found: Column) -> Column:
    """Anchors as text: the place and eight digits of the hash of each, hexadecimal."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.concat(
        F.hex(a["place"]), F.lit(":"), F.lpad(F.hex(a["hash"]), 8, "0")))), " ")


def _matched(a: Column, b: Column) -> Column:
    """Where the hashes that both arrays hold stand, as numbers with the place in ``a`` in the upper bits.

    Sorted by hash, text and place, equal hashes of one text are a group, next to that of the other text.
    """
    marked = lambda hashes, text: F.transform(hashes, lambda x, i: F.shiftleft(x * 2 + text, PLACE_BITS) + i)

    def pairs(line: Column) -> Column:
        group = lambda i: F.shiftright(F.get(line, i), PLACE_BITS)
        starts = F.filter(F.sequence(F.lit(0), F.size(line) - 1), lambda i: ~group(i).eqNullSafe(group(i - 1)))

        def zipped(at: Column) -> Column:
            start = lambda g: F.get(at, g)
            both = F.filter(F.sequence(F.lit(1), F.size(at) - 1), lambda g: F.shiftright(group(start(g - 1)), 1) == F.shiftright(group(start(g)), 1))
            place = lambda i: F.get(line, i).bitwiseAND(PLACE)
            return F.flatten(F.transform(both, lambda g: F.transform(
                F.sequence(F.lit(0), F.least(start(g) - start(g - 1), start(g + 1) - start(g)) - 1),
                lambda n: F.shiftleft(place(start(g - 1) + n), PLACE_BITS) + place(start(g) + n))))

        return _let(F.concat(starts, F.array(F.size(line))), zipped)

    return F.when(F.arrays_overlap(a, b), _let(F.sort_array(F.concat(marked(a, 0), marked(b, 1))), pairs)).otherwise(
        F.array().cast("array<bigint>"))


def _moves(matched: Column) -> Column:
    """By how many ranks each of the matched hashes moved."""
    ranked = F.transform(F.sort_array(matched), lambda x, rank: F.shiftleft(x.bitwiseAND(PLACE), PLACE_BITS) + rank)
    return F.transform(F.sort_array(ranked), lambda x, rank: F.abs(x.bitwiseAND(PLACE) - rank))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, less for those that moved, 0 to 1; 1 for equal texts."""
    hashes = lambda found: F.transform(found, lambda x: x["hash"])

    def kept(pair: Column) -> Column:
        # What both texts start with stays at its ranks, so only the rest has to be matched.
        first = F.array_position(F.zip_with(pair["a"], pair["b"], lambda x, y: x.eqNullSafe(y)), False).cast("int")
        rest = lambda x, start: F.slice(x, start, F.size(x))
        in_order = lambda start: _let(_moves(_matched(rest(pair["a"], start), rest(pair["b"], start))), lambda moves: _let(
            start - 1 + F.size(moves), lambda common: F.when(common == 0, 0.0).otherwise(
                # Ranks in the most different order differ by half the square of their number in all.
                common - 2 * F.aggregate(moves, F.lit(0).cast("long"), lambda total, x: total + x) / common)))
        sizes = F.size(pair["a"]), F.size(pair["b"])
        return _let(first, lambda start: F.when(start == 0, sizes[0]).otherwise(in_order(start))) / F.greatest(*sizes)

    return _let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), kept)


def compare_versions(rows: DataFrame, text: str = "text", edited: str = "edited_text",
                     other: str = "next_text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of each text and its edited version, and how near the text is to that and to another text.

    Null texts count as empty.
    """
    names = ("text", "edited", "other")
    texts = rows.select(F.col(key).alias("key"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in zip(
        (text, edited, other), names, strict=True)])
    given = texts.select("*", *[anchors(F.col(n)).alias(f"{n}_anchors") for n in names])
    near = lambda name: likeness(F.col("text_anchors"), F.col(f"{name}_anchors"))
    return given.select(
        F.col("key").alias(key), F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited"), 256).alias("edited_sha256"), fingerprint_text(F.col("text_anchors")).alias("fingerprint"),
        fingerprint_text(F.col("edited_anchors")).alias("edited_fingerprint"), near("edited").alias("near_edited"),
        near("other").alias("near_next"))
