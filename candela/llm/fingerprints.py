"""Fingerprints of texts from chains of words that follow common words.

Common words are frequent in running text and rare in menus and lists. Each
one starts a chain of the next content words; the set of a text's chains is
its fingerprint. In stretches without common words, such as lists, code or other
languages, every word starts a chain, so that an edit changes only chains near it.
Sets are compared by Jaccard similarity, and sets whose sizes differ too much for
a wanted similarity are never compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.texts import ROW, numbered

#: Common words of English, French, German and Spanish that start a chain.
COMMON = (
    "a and be by for he in is it of on that the this to was with "
    "au dans de des du elle est et la le les pour que qui sur un une "
    "auch auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "como con del el en las lo los no para por se su y"
).split()
CHAIN = 2
#: A word before so many others without a common one starts a chain itself.
STRETCH = 6
#: Scripts without blanks between words: each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
MARK = "\u0001"


def _common() -> str:
    """The common words as one pattern, those with the same first letter together."""
    first = sorted({w[0] for w in COMMON})
    return "|".join(f"{c}(?:{'|'.join(w[1:] for w in COMMON if w[0] == c)})" for c in first)


def with_chains(rows: DataFrame, text: str, name: str, length: int = CHAIN) -> DataFrame:
    """Add column `name`: the distinct chains of a text as sorted 32-bit numbers.

    Case, digits and punctuation don't count. A text of up to three words without
    any chain has one entry for all its words together; a text without words has none.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(spaced, r"[^\p{L}]++", " ")), F.lit(" "))
    following = "".join([rf"{MARK}*+ [^ {MARK}]++"] * length)
    free = rf"(?= [^ {MARK}]++(?: [^ {MARK}]++){{{STRETCH - 1}}})"
    common = F.regexp_extract_all("__marked", F.lit(f"(?:{MARK}|{free})(?=({following}))"), F.lit(1))
    every = F.regexp_extract_all("__marked", F.lit(f"(?=({following}))"), F.lit(1))
    bare = ~F.col("__marked").contains(MARK) & F.col("__marked").rlike("^(?: [^ ]++){4}")
    plain = F.translate(F.array_join(F.when(bare, every).otherwise(common), "\n"), MARK, "")
    # Columns of their own, as Spark would otherwise repeat the searches for each use.
    staged = rows.withColumn("__words", words).withColumn("__marked", F.regexp_replace("__words", f" (?:{_common()})(?= )", MARK))
    staged = staged.withColumn("__found", plain)
    whole = F.when(F.trim("__words") != "", F.col("__words")).otherwise("")
    staged = staged.withColumn("__found", F.when(F.col("__found") == "", whole).otherwise(F.col("__found")))
    numbers = F.array_sort(F.array_distinct(F.transform(F.split("__found", "\n"), F.crc32)))
    return staged.withColumn(name, F.when(F.col("__found") == "", F.array().cast("array<bigint>")).otherwise(numbers)).drop("__words", "__marked", "__found")


def fingerprint(chain_set: Column) -> Column:
    """A fingerprint as text: its chains as hexadecimal numbers joined by blanks."""
    return F.array_join(F.transform(chain_set, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two chain sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def alike(a: Column, b: Column, least: float) -> Column:
    """Whether two sets are at least so similar; sizes too far apart settle it without a comparison."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(small < least * large, False).otherwise(likeness(a, b) >= least)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, the chain set and the fingerprint of every row; equal texts have equal ones."""
    return with_chains(docs.select("doc_id", "text"), "text", "chains").drop("text").withColumn("fingerprint", fingerprint(F.col("chains")))

def similar_pairs(prints: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of doc_ids whose chain sets are different but alike to `least` or more, 0 < least <= 1.

    `prints` has doc_id and chains; rows with equal sets are one, under their smallest
    doc_id. Sets are partitioned by length, and only neighbouring lengths that share
    one of their rarest chains are compared.
    """
    sets = numbered(prints.where(F.size("chains") > 0).groupBy("chains").agg(F.min("doc_id").alias("doc_id")))
    # Sets that are alike are in the same band of lengths or in two that touch.
    band = F.floor(F.log(F.size("chains")) / (1e-6 - math.log(least)))
    each = sets.select(ROW, F.size("chains").alias("n"), band.alias("band"), F.explode("chains").alias("chain"))
    ranked = each.join(each.groupBy("chain").agg(F.count(F.lit(1)).alias("sets")), "chain")
    ordered = ranked.groupBy(ROW, "n", "band").agg(F.array_sort(F.collect_list(F.struct("sets", "chain"))).alias("own"))
    # Two sets that share none of so many chains have too few others in common.
    need = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    rare = ordered.select(ROW, "n", "band", F.explode(F.slice("own", F.lit(1), need)["chain"]).alias("chain"))
    small = rare.toDF("a", "n_a", "band", "chain")
    large = rare.select(F.col(ROW).alias("b"), F.col("n").alias("n_b"), F.explode(F.array("band", F.col("band") - 1)).alias("band"), "chain")
    met = small.join(large, ["chain", "band"]).where("n_a < n_b or (n_a = n_b and a < b)").select("a", "b").distinct()
    left, right = sets.toDF("set_a", "id_a", "a"), sets.toDF("set_b", "id_b", "b")
    near = met.join(left, "a").join(right, "b").where(alike(F.col("set_a"), F.col("set_b"), least))
    return near.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
