"""Statistical randomness tests for tokens, implemented as Spark expressions.

Each test's null hypothesis is that the token's characters are independent, uniform draws from its
inferred alphabet. Words, names and paths fail at least one test; generated keys pass them all.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The token regex and alphabet of each encoding, most specific first. Single-case encodings require
# a digit; otherwise any word would pass as a random draw from 26 letters.
ENCODINGS = {
    "hex": ("(?=.*[0-9])(?=.*[a-f])[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("(?=.*[0-9])(?=.*[A-F])[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", ascii_uppercase + "234567"),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": (".+", ascii_uppercase + ascii_lowercase + digits + "+/"),
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")

# P-values are rounded up into log-scale bins, with this many per power of two, down to 2 ** -64.
_STEPS_PER_HALVING = 16
_LAST_STEP = 64 * _STEPS_PER_HALVING


def with_p_values(tokens_df: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, the p-value of each test, and the combined ``p``.

    - ``p_symbols``, ``p_classes``: chi-squared tests for uniform symbol frequencies, per symbol
      and pooled by character class. Pooling gives the test power on short tokens.
    - ``p_runs``: runs test on the lower and upper halves of the alphabet.
    - ``p_serial``: serial correlation test on adjacent symbols.

    ``p`` is the Bonferroni-corrected minimum, which is valid under any dependence between tests.
    """
    encoding = F.coalesce(
        *(
            F.when(F.col("token").rlike(f"^{pattern}$"), name)
            for name, (pattern, _) in ENCODINGS.items()
        )
    )
    alphabets = F.map_from_arrays(
        F.lit([*ENCODINGS]), F.lit([x for _, x in ENCODINGS.values()])
    )
    tests = {
        "p_symbols": _symbol_test(),
        "p_classes": _class_test(),
        "p_runs": _runs_test(),
        "p_serial": _serial_test(),
    }
    # Normalize URL-safe base64, which differs from standard base64 in only two symbols.
    symbols = F.translate("token", "-_", "+/")
    centred_sql = "transform(split(symbols, ''), c -> instr(alphabet, c) - (k + 1) / 2)"
    products_sql = (
        "zip_with(slice(centred, 1, n - 1), slice(centred, 2, n - 1), (a, b) -> a * b)"
    )
    return (
        tokens_df.withColumns(
            {"encoding": encoding, "symbols": symbols, "n": F.length("token")}
        )
        .withColumn("alphabet", alphabets[F.col("encoding")])
        .withColumn("k", F.length("alphabet"))
        .withColumn("centred", F.expr(centred_sql))
        .withColumn("products", F.expr(products_sql))
        .withColumns(tests)
        .withColumn("p", F.least(F.least(*tests) * len(tests), F.lit(1.0)))
        .select(*tokens_df.columns, "encoding", *tests, "p")
    )


def filter_random_tokens(
    p_values_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Filter the materialized output of :func:`with_p_values` to plausibly random tokens.

    The Benjamini-Hochberg procedure rejects the rest, so that the expected fraction of random
    tokens among those rejected is at most ``false_discovery_rate``. It is stratified by encoding
    and log2 length bucket because test power grows with length: a large number of long, clearly
    structured tokens must not make short ones easier to reject.

    Ranks come from a histogram of all p-values, which avoids sorting the tokens. The broadcast
    table has one row per encoding and length bucket.
    """
    stratum_cols = ["encoding", "length_class"]
    p_value_bin = F.least(F.floor(-F.log2("p") * _STEPS_PER_HALVING), F.lit(_LAST_STEP))
    binned_df = p_values_df.withColumns(
        {"length_class": F.floor(F.log2(F.length("token"))), "step": p_value_bin}
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    ecdf = F.sum("count").over(stratum_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(stratum_window)
    is_within_threshold = F.pow(0.5, F.col("step") / _STEPS_PER_HALVING) <= F.col(
        "line"
    )
    cutoffs_df = (
        binned_df.groupBy(*stratum_cols, "step")
        .count()
        .withColumn("line", false_discovery_rate * ecdf)
        .groupBy(*stratum_cols)
        .agg(F.min(F.when(is_within_threshold, F.col("step"))).alias("cutoff"))
    )
    joined_df = binned_df.join(F.broadcast(cutoffs_df), stratum_cols)
    return joined_df.filter("cutoff IS NULL OR step < cutoff").select(
        *p_values_df.columns
    )


def _symbol_test() -> Column:
    count_sql = "n - length(replace(symbols, c, ''))"
    sum_squares_sql = (
        f"aggregate(split(alphabet, ''), 0D, (total, c) -> total + pow({count_sql}, 2))"
    )
    return _chi_squared_tail(F.expr(f"k / n * {sum_squares_sql} - n"), F.col("k") - 1)


def _class_test() -> Column:
    statistic, n_classes = F.lit(0.0), F.lit(0)
    for char_class in map(F.lit, CHARACTER_CLASSES):
        expected = F.col("n") / F.col("k") * F.regexp_count("alphabet", char_class)
        deviation = F.try_divide(
            (F.regexp_count("symbols", char_class) - expected) ** 2, expected
        )
        statistic += F.coalesce(deviation, F.lit(0.0))
        n_classes += F.regexp_like("alphabet", char_class).cast("int")
    return _chi_squared_tail(statistic, n_classes - 1)


def _runs_test() -> Column:
    """Return the two-sided p-value of the runs test.

    Every alphabet has an even size, so each symbol starts a new run with probability 1/2.
    """
    z = F.expr("(2D * size(filter(products, x -> x < 0)) - (n - 1)) / sqrt(n - 1)")
    return 2 * _normal_tail(F.abs(z))


def _serial_test() -> Column:
    variance_sql = "(k * k - 1) / 12"
    z = F.expr(
        f"aggregate(products, 0D, (total, x) -> total + x) / ({variance_sql} * sqrt(n - 1))"
    )
    return 2 * _normal_tail(F.abs(z))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability.

    Uses the Wilson-Hilferty transformation: the cube root of the statistic is nearly normal.
    """
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability.

    Uses the Borjesson-Sundberg approximation, which is within 0.3% even for extreme z-scores.
    """

    def compute_tail_probability(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    # Bind the z-score to a lambda argument so it is evaluated once rather than at every use.
    return F.transform(F.array(z_score), compute_tail_probability)[0]
