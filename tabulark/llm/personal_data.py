"""Personal data in texts by weak supervision, in DataFrame expressions only.

Fixed patterns find e-mail and IP addresses, card and phone numbers; these
always count. Looser candidates (numbers in groups, addresses spelled with
"at" and "dot") are judged by labelers that may each be wrong: shape rules, a
gazetteer of contact words near the span, and its immediate context. The
labelers' votes are counted over the whole corpus, expectation-maximisation
estimates from the counts how reliable each labeler is, and the resulting
probabilities train a logistic span classifier that also sees the span's
length and grouping. Only the counts per vote pattern reach the driver: at most
two to the power of the number of features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.spans import apart_from, count_of, joined, matches

BASE_KINDS = ("email", "ip", "card", "phone")

# The possessive forms and look-behinds change no match: they only keep a
# failing search from starting again inside the same run of characters.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

LOOSE = (r"(?<![0-9A-Za-z+.,-])\(?[0-9]{2,4}\)?(?:[ ./-][0-9]{2,4}){2,4}(?![0-9A-Za-z.,-]?[0-9])"
         r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
         r"(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,8}")

#: Words that announce contact details or identity numbers.
CONTACT_WORDS = ("phone", "mobile", "cell", "tel", "fax", "call", "text me", "ssn",
                 "social security", "passport", "e-mail", "email", "mail", "contact", "telefon",
                 "handy", "anruf", "ausweis", "téléphone", "portable", "courriel", "teléfono",
                 "móvil", "correo", "pasaporte")

#: What the classifier sees of a span; the first four are the labelers' votes.
FEATURES = ("known_shape", "not_a_date", "contact_word_near", "labelled_before", "nine_digits",
            "one_separator")
VOTES = 4


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit counts doubled, less 9
    where that exceeds 9."""
    parts = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d)
        .cast("int"))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, each kind on its own."""
    def is_card(found: Column) -> Column:
        return F.length(_digits(found)).between(13, 19) & passes_luhn(_digits(found))

    has_digit = text.rlike("[0-9]")
    return F.concat(
        matches(text, EMAIL, "email", 0, F.instr(text, "@") > 0, lambda found: F.lit(True)),
        matches(text, IP, "ip", 1, has_digit,
                lambda found: found.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")),
        matches(text, CARD, "card", 2, has_digit, is_card),
        matches(text, PHONE, "phone", 3, F.instr(text, "+") > 0,
                lambda found: F.length(_digits(found)).between(9, 15)))


def _features(span: Column) -> list[Column]:
    """The features of a span as booleans, in the order of ``FEATURES``."""
    found, digits, before = span["found"], _digits(span["found"]), F.lower(span["before"])
    return [
        (span["rank"] < len(BASE_KINDS)) | found.rlike(
            r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|[(\[]at[)\]]"),
        ~found.rlike(r"^(?:(?:19|20|21)[0-9]{2}[ ./-][0-9]{2}[ ./-][0-9]{2}"
                     r"|[0-9]{2}[ ./-][0-9]{2}[ ./-](?:19|20|21)?[0-9]{2})$"),
        before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(CONTACT_WORDS)})(?!\p{{L}})"),
        before.rlike(r"[:#(]\s*$"),
        F.length(digits) >= 9,
        F.size(F.array_distinct(F.regexp_extract_all(found, F.lit("[ ./-]"), F.lit(0)))) <= 1,
    ]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each vote pattern to be personal data.

    ``votes`` holds one 0/1 row per pattern, ``counts`` how often it occurs.
    Labelers are taken to err independently; the first guess is the share of
    positive votes."""
    posterior = votes.mean(axis=1)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - posterior), counts * posterior])
        total = weight.sum(axis=1) + 2
        rate = (weight @ votes + 1) / total[:, None]
        log = np.log(total / total.sum()) + votes @ np.log(rate).T + (1 - votes) @ np.log(1 - rate).T
        posterior = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return posterior


def fit_span_classifier(patterns: np.ndarray, counts: np.ndarray, target: np.ndarray,
                        rounds: int = 500) -> np.ndarray:
    """Logistic weights (last: intercept) for soft targets, lightly shrunk."""
    x = np.column_stack([patterns, np.ones(len(patterns))])
    share, weights = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-x @ weights)) - target
        weights -= 2.0 * (x.T @ (share * error) + 1e-3 * weights)
    return weights


def _with_candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")) \
        .withColumn("base", base_spans(F.col("text")))
    loose = matches(F.col("text"), LOOSE, "contact", len(BASE_KINDS),
                    F.col("text").rlike(r"[0-9][ ./-]\(?[0-9]|[(\[]at[)\]]"),
                    lambda found: F.lit(True))
    return found.withColumn("loose", loose).withColumn("loose", apart_from(F.col("loose"), F.col("base")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """Personal data in every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the fixed
    patterns' spans), spans (these and the classifier's "contact" spans, as
    ``kind:start:end``). Null and empty texts have no spans; repeated rows are
    searched alike; other columns are ignored. Without candidates in the corpus
    nothing is fitted and only the fixed patterns count.
    """
    rows = _with_candidates(docs, id_column, text_column)
    votes = (rows.select(F.explode(F.concat("base", "loose")).alias("span"))
             .select(*[f.cast("int").alias(n) for n, f in
                       zip(FEATURES, _features(F.col("span")))])
             .groupBy(*FEATURES).count().orderBy(*FEATURES).collect())
    if votes:
        table = np.array(votes, float)
        patterns, counts = table[:, :-1], table[:, -1]
        target = estimate_reliabilities(patterns[:, :VOTES], counts)
        weights = fit_span_classifier(patterns, counts, target)

        def accepted(span: Column) -> Column:
            score = F.lit(float(weights[-1]))
            for weight, feature in zip(weights, _features(span)):
                score = score + feature.cast("int") * float(weight)
            return score >= float(np.log(threshold / (1 - threshold)))

        rows = rows.withColumn("loose", F.filter("loose", accepted))
    base = F.col("base")
    return rows.select(
        "doc_id", *[count_of(base, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.concat("base", "loose")).alias("spans"))
