"""Leaked credentials in texts, in DataFrame expressions only.

Fixed patterns find assignments to secret-like names, access key ids and long
hexadecimal strings; these always count. Any other long token that mixes
letters and digits takes a battery of randomness tests in the encoding its
characters suggest: chi-squared uniformity over the alphabet, runs above and
below the alphabet's middle, and correlation of neighbouring characters.

A token is reported when two things hold. The battery does not reject that it
is random; and its characters are so evenly spread that word-like text of that
length would rarely reach it. Both are p-values per token, judged by the
Benjamini-Hochberg rule over all tokens of similar length: of the tokens that
the battery rejects, at most ``WRONGLY_REJECTED`` are expected to be random, and
of those reported at most ``false_share`` to be text. Short tokens can hardly
give small p-values and are therefore rarely reported without a fixed pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.spans import apart_from, count_of, joined, matches

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]+"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

#: Alphabets by the characters a token may hold, the narrowest first.
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[0-9A-Z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
#: Sums of squared and cubed letter frequencies of natural text.
TEXT_SQUARES, TEXT_CUBES = 0.066, 0.0056
LENGTH_STEPS = (24, 32, 48, 64, 96)
WRONGLY_REJECTED = 0.01
STEPS_PER_UNIT = 20  # of the natural logarithm of a p-value


def base_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, each kind on its own."""
    return F.concat(
        matches(text, ASSIGN, "assign", 0, text.rlike("[:=]"),
                lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 8),
        matches(text, ACCESS, "access", 1, F.instr(text, "AKIA") > 0,
                lambda found: F.length(found) >= 16),
        matches(text, HEX, "hex", 2, F.lit(True), lambda found: F.lit(True)))


def _probability_below(z: Column) -> Column:
    """Logistic approximation of the normal distribution function."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """Struct of (p_random, p_text, step) for a token: the probability that a
    random token does as badly in one of the three tests, that text of its
    length is spread as evenly, and the token's length class."""
    body = F.regexp_replace(token, "=+$", "")
    alphabet = F.lit(ALPHABETS[""])
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet) if pattern else alphabet
    n, k = F.length(body).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.regexp_extract_all(body, F.lit("."), F.lit(0))), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    places = F.transform(F.regexp_extract_all(body, F.lit("."), F.lit(0)),
                         lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    neighbours = F.zip_with(F.slice(places, F.lit(1), F.length(body) - 1),
                            F.slice(places, F.lit(2), F.length(body) - 1),
                            lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(neighbours, F.lit(0.0),
                          lambda t, p: t + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0))
    products = F.aggregate(neighbours, F.lit(0.0), lambda t, p: t + p["a"] * p["b"])
    uniform = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
    text_mean = n + n * (n - 1) * TEXT_SQUARES
    text_deviation = F.sqrt(2 * n * (n - 1) * (TEXT_SQUARES + 2 * (n - 2) * TEXT_CUBES
                                               - (2 * n - 3) * TEXT_SQUARES ** 2))
    step = sum(((n >= limit).cast("int") for limit in LENGTH_STEPS), F.lit(0))
    worst = F.least(_probability_below(-uniform), 2 * _probability_below(-F.abs(runs)),
                    2 * _probability_below(-F.abs(serial)))
    return F.struct(
        F.least(3 * worst, F.lit(1.0)).alias("p_random"),
        _probability_below((squares - text_mean) / text_deviation).alias("p_text"),
        step.alias("step"))


def discovery_limits(histogram: list[tuple[int, int, int]], false_share: float) -> dict[int, float]:
    """Largest reported log p-value step per length class.

    ``histogram`` holds (class, step of log p, tokens). A limit is allowed if
    tokens * p is at most ``false_share`` times the tokens at or below it."""
    limits: dict[int, float] = {}
    for step in {row[0] for row in histogram}:
        rows = sorted((at, n) for s, at, n in histogram if s == step)
        total, seen = sum(n for _, n in rows), 0
        for at, n in rows:
            seen += n
            p = 2.718281828459045 ** (at / STEPS_PER_UNIT)
            if total * p <= false_share * seen:
                limits[step] = at
    return limits


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 false_share: float = 0.05) -> DataFrame:
    """Credentials in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the fixed
    patterns' spans), spans (these and the "random" tokens, as
    ``kind:start:end`` by start). Null and empty texts have none; repeated rows
    are searched alike; other columns are ignored.
    """
    text = F.col("text")
    has_token = text.rlike(TOKEN)
    mixed = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"
    rows = (docs.select(F.col(id_column).alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .withColumn("base", base_spans(text))
            .withColumn("tokens", matches(text, TOKEN, "random", len(BASE_KINDS), has_token,
                                          lambda found: found.rlike(mixed)))
            .withColumn("tokens", apart_from(F.col("tokens"), F.col("base"))))

    def logarithm(p: Column) -> Column:
        return F.log(F.greatest(p, F.lit(1e-12))) * STEPS_PER_UNIT

    histogram = (rows.where(has_token).select(F.explode("tokens").alias("span"))
                 .select(randomness(F.col("span.found")).alias("judged"))
                 .groupBy("judged.step", F.ceil(logarithm(F.col("judged.p_random"))).cast("int").alias("p_random"),
                          F.ceil(logarithm(F.col("judged.p_text"))).cast("int").alias("p_text")).count().collect())
    not_random = discovery_limits([(r[0], r[1], r[3]) for r in histogram], WRONGLY_REJECTED)
    not_text = discovery_limits([(r[0], r[2], r[3]) for r in histogram], false_share)

    def reported(span: Column) -> Column:
        def within(judged: Column, p: str, limits: dict[int, float]) -> Column:
            allowed = F.lit(-1e9)
            for step, limit in limits.items():
                allowed = F.when(judged["step"] == step, F.lit(float(limit))).otherwise(allowed)
            return logarithm(judged[p]) <= allowed

        return F.exists(F.array(randomness(span["found"])), lambda judged: within(
            judged, "p_text", not_text) & ~within(judged, "p_random", not_random))

    base, everything = F.col("base"), F.concat("base", F.filter("tokens", reported))
    return rows.select(
        "doc_id", *[count_of(base, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base, by_start=True), 256).alias("base_sha256"),
        joined(everything, by_start=True).alias("spans"))
