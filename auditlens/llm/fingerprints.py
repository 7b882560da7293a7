"""I-Match fingerprints of documents.

Very common and very rare terms say little about what a text is. The lexicon
holds the terms in between: those within a band of inverse document frequency.
It is dealt at random into many small lexicons. A document's terms of each small
lexicon, distinct and sorted, are hashed; the fingerprint is the list of these
hashes. A small edit changes the few hashes whose terms it touches, so the share
of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.common import let, materialize

#: Terms in this share of the documents at least and at most.
BAND = (0.01, 0.1)
LEXICONS = 64
TERM = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))
    return F.array_distinct(F.transform(found, lambda term: F.xxhash64(term)))


def build_lexicon(df: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """One row with the array ``lexicon`` of the term hashes within the band.

    Every text counts. The lexicon does not grow with the corpus: a term in at
    least 1% of the documents takes 1% of all (document, term) pairs, so there
    are at most 100 times as many terms as an average document has.
    """
    documents = df.count()
    counts = df.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    inside = counts.where(F.col("count").between(band[0] * documents, band[1] * documents))
    return materialize(inside.agg(F.sort_array(F.collect_list("term")).alias("lexicon")))


def add_fingerprint(df: DataFrame, text: str, lexicon: Column, name: str, lexicons: int = LEXICONS) -> DataFrame:
    """Add one number for each small lexicon: 1 to 4095 by its terms in the text, 0 if there are none.

    ``lexicon`` is the array of ``build_lexicon``, as a scalar. A text without
    any lexicon term is described by all of its terms; an empty or null text
    has only zeros.
    """

    def hashed(own: Column) -> Column:
        return F.when(F.size(own) == 0, F.lit(0)).otherwise(F.pmod(F.xxhash64(own), F.lit(4095)).cast("int") + 1)

    def dealt(kept: Column) -> Column:
        own = lambda lot: F.filter(kept, lambda term: F.pmod(term, F.lit(lexicons)) == lot)
        return F.transform(F.sequence(F.lit(0), F.lit(lexicons - 1)), lambda lot: let(own(lot), hashed))

    kept = F.sort_array(F.when(F.size("_inside") > 0, F.col("_inside")).otherwise(F.col("_terms")))
    return (
        df.withColumn("_terms", terms(F.col(text)))
        .withColumn("_inside", F.array_intersect("_terms", lexicon))
        .withColumn(name, let(kept, dealt))
        .drop("_terms", "_inside")
    )


def likeness(one: Column, other: Column) -> Column:
    """Equal numbers of two fingerprints as a share of those that either has; 1 for two without any."""
    count = lambda hit: F.aggregate(F.zip_with(one, other, hit), F.lit(0), lambda total, x: total + x)
    either = count(lambda a, b: F.when((a != 0) | (b != 0), 1).otherwise(0))
    equal = count(lambda a, b: F.when((a != 0) & (a == b), 1).otherwise(0))
    return F.when(either == 0, F.lit(1.0)).otherwise(equal / F.greatest(either, F.lit(1))).cast("double")


def as_text(numbers: Column) -> Column:
    """A fingerprint as a string of three hexadecimal digits for each number."""
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.lower(F.hex(n)), 3, "0")), "")
