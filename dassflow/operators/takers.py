"""Find submissions that look like one person taking the survey again.

Two takings match when they lie close in time, agree in background and differ
in few answers. Comparing all pairs is out of reach, so candidates are looked up
by parts of the answers: the 42 answers are dealt into bands, and two takings
that differ in at most ``k`` answers agree in all but ``k`` bands at least. Every
taking is filed under each choice of that many bands, together with its
background and time period. So one frequent country is spread over as many
keys as people answer differently, and no matching pair is missed.

Takings travel with their answers packed into two numbers, three bits for each
answer, so that candidates are compared by a few bit operations. Only the pairs
found this way are checked for equal backgrounds and for unusual answers.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.operators.versions import without_copies

ANSWERS = tuple(f"Q{j}A" for j in range(1, 43))
BACKGROUND = ("country", "gender", "engnat", "race", "hand")
DAYS, DIFFERENT = 90, 5

# Bands beyond the number of answers that may differ: so many agree in every match.
# More give fewer false candidates, but file each taking under more keys.
AGREEING_BANDS = 1

# Answers in one packed number, and the codes of what isn't an answer from 0 to GREATEST.
PACKED, GREATEST, MISSING, OTHER = 21, 5, 6, 7


def packed(answers: tuple[str, ...]) -> Column:
    """The codes of up to ``PACKED`` answers in one number; unequal codes mean unequal answers."""
    codes = (F.when(F.col(a).between(0, GREATEST), F.col(a)).when(F.col(a).isNull(), MISSING).otherwise(OTHER).cast("bigint") for a in answers)
    return reduce(Column.bitwiseOR, (F.shiftleft(code, 3 * i) for i, code in enumerate(codes)))


def unequal_codes(a: Column, b: Column) -> Column:
    """How many of the codes packed into ``a`` and ``b`` differ."""
    bits = a.bitwiseXOR(b)
    any_bit = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(any_bit.bitwiseAND(F.lit(sum(1 << 3 * i for i in range(PACKED)))))


def filed_under(bands: int, agreeing: int) -> Column:
    """The hashes of each choice of ``agreeing`` bands of the packed answers."""

    def part(chosen: tuple[int, ...], start: int) -> Column:
        places = (i for i in range(PACKED) if (start + i) % bands in chosen)
        return F.lit(sum(7 << 3 * i for i in places)).cast("bigint")

    return F.array(*(
        F.xxhash64(F.lit(number), F.col("low").bitwiseAND(part(chosen, 0)), F.col("high").bitwiseAND(part(chosen, PACKED)))
        for number, chosen in enumerate(combinations(range(bands), agreeing))
    ))


def repeat_takers(responses: DataFrame, days: int = DAYS, different: int = DIFFERENT, background: tuple[str, ...] = BACKGROUND) -> DataFrame:
    """Pairs of takings at most ``days`` apart with equal ``background`` and at most ``different`` other answers.

    A taking is a distinct ``(response_id, loaded_at)``; identical copies count
    once. The earlier taking comes first, then the lesser id.
    """
    bands = different + AGREEING_BANDS
    span = days * 86_400_000_000
    # Answers that share the code OTHER may still differ, so takings with such answers keep all as they are.
    others = reduce(Column.__or__, (~F.col(a).between(0, GREATEST) for a in ANSWERS))
    takings = without_copies(responses.select(
        "response_id", "loaded_at", F.struct(*background).alias("background"), packed(ANSWERS[:PACKED]).alias("low"),
        packed(ANSWERS[PACKED:]).alias("high"), F.when(others, F.array(*ANSWERS)).alias("answers"),
    ))
    period = F.floor(F.unix_micros("loaded_at") / span)
    # Hashes only find candidates, so it is harmless that a NULL leaves them as they are.
    filed = takings.withColumn("choice", F.explode(filed_under(bands, AGREEING_BANDS)))

    def keyed(rows: DataFrame, in_period: Column) -> DataFrame:
        return rows.select("response_id", "loaded_at", "low", "high", F.xxhash64("choice", "background", in_period).alias("key"))

    # The later of two takings lies in the earlier one's period or the next.
    first = keyed(filed, period).alias("a")
    second = keyed(filed.withColumn("period", F.explode(F.array(period, period - 1))), F.col("period")).alias("b")
    coded = unequal_codes(F.col("a.low"), F.col("b.low")) + unequal_codes(F.col("a.high"), F.col("b.high"))
    later = F.struct("a.loaded_at", "a.response_id") < F.struct("b.loaded_at", "b.response_id")
    near = F.unix_micros("b.loaded_at") - F.unix_micros("a.loaded_at") <= span
    # Sizes are estimated without the many keys of each taking, so Spark would broadcast too large a side.
    pairs = first.join(second.hint("merge"), [F.col("a.key") == F.col("b.key"), coded <= different, near, later])
    # A pair meets under every choice of bands in which it agrees.
    candidates = pairs.select(
        F.col("a.response_id").alias("first_id"), F.col("a.loaded_at").alias("first_loaded_at"),
        F.col("b.response_id").alias("second_id"), F.col("b.loaded_at").alias("second_loaded_at"), coded.alias("coded"),
    ).distinct()
    return confirmed(candidates, takings.select("response_id", "loaded_at", "background", "answers"), different)


def confirmed(candidates: DataFrame, takings: DataFrame, different: int) -> DataFrame:
    """The candidates with equal backgrounds and few different answers.

    Both are looked up for the few pairs found, instead of travelling with every key of a taking.
    """
    for side, place in (("a", "first"), ("b", "second")):
        same = F.col(f"{side}.response_id").eqNullSafe(F.col(f"{place}_id")) & (F.col(f"{side}.loaded_at") == F.col(f"{place}_loaded_at"))
        candidates = candidates.join(takings.alias(side).hint("merge"), same)
    unequal = sum((~F.get("a.answers", F.lit(i)).eqNullSafe(F.get("b.answers", F.lit(i)))).cast("int") for i in range(len(ANSWERS)))
    n_different = F.when(F.col("a.answers").isNotNull() & F.col("b.answers").isNotNull(), unequal).otherwise(F.col("coded"))
    agree = F.col("a.background").eqNullSafe(F.col("b.background"))
    return candidates.where(agree).select("first_id", "first_loaded_at", "second_id", "second_loaded_at", n_different.cast("int").alias("n_different")).where(F.col("n_different") <= different)
