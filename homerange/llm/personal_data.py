"""Personal data in texts: exact patterns, and a span classifier trained without labels.

E-mail addresses, IP addresses, payment cards and international phone numbers are found by pattern and
check (number ranges, checksums). Other numbers with seven or more digits are candidates: national
phone numbers, identity numbers and mistyped cards look like order numbers and measurements. Several weak
labelers vote on each candidate: patterns, a gazetteer of words that announce personal numbers, and the
characters around it. Expectation-maximisation over the counts of distinct vote patterns estimates how
reliable each labeler is, without any labelled text. Its probabilities then train a naive Bayes
classifier on the shape and the context of the span, which also decides where no labeler votes.

Defined cases: null texts are empty and have no spans; repeated rows are judged alike; other columns pass
through. All counts run over all documents; only the vote patterns and the classifier's feature buckets,
both of fixed number, reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from homerange.llm.spans import LABELLED, find_spans, labelled, mask, overlaps
from homerange.llm.storage import broadcast_if_small, stored

# A match can only start where a run of its first characters does, or where the last match ended; saying so
# keeps the search linear on very long runs. The possessive repetitions never have to give characters back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_RANGE = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?(?:\.|$)){4}$"

#: Seven or more digits with few separators between them.
CANDIDATE = r"[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"
#: How much text before and after a candidate the labelers see.
CONTEXT = 24
#: Words that announce a personal number, in the languages of the corpus.
ANNOUNCING = (
    "account", "call", "card", "carte", "cell", "compte", "contact", "cuenta", "fax", "iban", "id", "karte", "konto",
    "mobile", "movil", "passport", "phone", "ssn", "tarjeta", "tel", "telefon", "telefono", "visa",
)
BUCKETS = 512
ROUNDS = 50


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def with_exact_spans(documents: DataFrame) -> DataFrame:
    """Add the array columns email, ip, card and phone."""
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    return documents.select(
        "*",
        find_spans(text, EMAIL, F.contains(text, F.lit("@"))).alias("email"),
        F.filter(find_spans(text, IP, digit), lambda x: x["value"].rlike(IP_RANGE)).alias("ip"),
        F.filter(find_spans(text, CARD, digit), lambda x: _is_card(x["value"])).alias("card"),
        F.filter(
            find_spans(text, PHONE, F.contains(text, F.lit("+"))), lambda x: F.length(_digits(x["value"])).between(10, 15)
        ).alias("phone"),
    )


def exact_spans() -> Column:
    return labelled({kind: F.col(kind) for kind in ("email", "ip", "card", "phone")})


def _votes() -> Column:
    """One vote per labeler: 1 personal, -1 not, 0 no opinion."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")
    n = F.length(_digits(value))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    never = F.lit(False)
    return F.array(
        vote(value.rlike(r"^(?:\(?[0-9]{3}\)?[\x20.-]+[0-9]{3}[\x20.-]+[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"), never),
        vote((n >= 13) & F.call_function("luhn_check", _digits(value)), n >= 13),
        vote(before.rlike(rf"\b(?:{'|'.join(ANNOUNCING)})\b[^a-z0-9]*$"), never),
        vote(before.rlike(r"\+$"), before.rlike(r"(?:[$€£#=/_]|\b(?:isbn|no|order|version|v)\b)[^a-z0-9]*$")),
        vote(never, value.rlike(r"^(?:(?:19|20)[0-9]{2}[.-]?[0-9]{2}[.-]?[0-9]{2}|[0-9]+\.[0-9]+$)")),
        vote(never, after.rlike(r"^[A-Za-z0-9_/%]") | before.rlike(r"[a-z0-9_/]$")),
    )


def _features() -> Column:
    """Buckets of the span's shape, its length, the word before and the character after."""
    shape = F.regexp_replace("value", "[0-9]", "9")
    word = F.regexp_extract(F.lower("before"), r"(\p{L}+)[^\p{L}]*$", 1)
    parts = (shape, F.length(_digits(F.col("value"))).cast("string"), word, F.substring("after", 1, 1))
    return F.array(*(F.pmod(F.xxhash64(F.lit(i), part), F.lit(BUCKETS)).cast("int") for i, part in enumerate(parts)))


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end, votes, features, exact) of every candidate number; `exact`: a pattern has found it."""
    text = F.coalesce("text", F.lit(""))
    found = with_exact_spans(documents.select("doc_id", "text"))
    spans = found.select("doc_id", "text", exact_spans().alias("known"), find_spans(text, CANDIDATE, text.rlike("[0-9]")).alias("spans"))
    first = F.greatest(F.col("start") - CONTEXT, F.lit(0))
    return (
        spans.select("doc_id", "text", "known", F.explode("spans").alias("span"))
        .select("doc_id", "text", "known", "span.*")
        .select(
            *("doc_id", "start", "end", "value"),
            F.substring("text", first + 1, F.col("start") - first).alias("before"),
            F.substring("text", F.col("end") + 1, F.lit(CONTEXT)).alias("after"),
            overlaps(F.col("known"), F.col("start"), F.col("end")).alias("exact"),
        )
        .select("doc_id", "start", "end", _votes().alias("votes"), _features().alias("features"), "exact")
    )


def labeler_weights(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Log odds of the classes, and of each labeler's votes, from the counts of vote patterns.

    Expectation-maximisation for two classes whose votes are independent given the class. It starts from the
    majority vote; every count is smoothed by one half.
    """
    labelers = range(len(next(iter(patterns), ())))
    belief = {votes: 1 / (1 + math.exp(-sum(votes))) for votes in patterns}
    prior, weights = 0.0, [dict.fromkeys((-1, 0, 1), 0.0) for _ in labelers]
    for _ in range(ROUNDS):
        yes = sum(n * belief[votes] for votes, n in patterns.items())
        no = sum(patterns.values()) - yes
        prior = math.log((yes + 0.5) / (no + 0.5))
        for i in labelers:
            for vote in weights[i]:
                cast = [(n, belief[votes]) for votes, n in patterns.items() if votes[i] == vote]
                for_yes, for_no = sum(n * p for n, p in cast), sum(n * (1 - p) for n, p in cast)
                weights[i][vote] = math.log((for_yes + 0.5) / (yes + 1.5)) - math.log((for_no + 0.5) / (no + 1.5))
        for votes in belief:
            odds = prior + sum(weights[i][vote] for i, vote in enumerate(votes))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return prior, weights


def classified(found: DataFrame) -> DataFrame:
    """Candidates with `score`, the classifier's log odds that the number is personal."""
    counts = found.groupBy("votes").count().collect()  # at most three to the number of labelers
    prior, weights = labeler_weights({tuple(row["votes"]): row["count"] for row in counts})
    odds = F.lit(prior)
    for i, weight in enumerate(weights):
        vote = F.col("votes")[i]
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    belief = 1 / (1 + F.exp(-odds))
    trained = found.select(belief.alias("yes"), F.explode("features").alias("bucket")).groupBy("bucket")
    table = {row["bucket"]: row for row in trained.agg(F.sum("yes").alias("yes"), F.count("*").alias("n")).collect()}
    total = sum(row["n"] for row in table.values()) or 1
    share = sum(row["yes"] for row in table.values())
    base = math.log((share + 0.5) / (total - share + 0.5))
    learned = [
        math.log((table[i]["yes"] + 0.5) / (table[i]["n"] - table[i]["yes"] + 0.5)) - base if i in table else 0.0
        for i in range(BUCKETS)
    ]
    lookup = F.array(*map(F.lit, learned))
    score = F.aggregate("features", F.lit(base), lambda sum_, bucket: sum_ + F.get(lookup, bucket))
    return found.withColumn("score", score)


def with_personal_spans(documents: DataFrame) -> DataFrame:
    """The exact arrays, `exact_spans` and `spans` of every document: labelled spans, the classifier's as `number`.

    The document's own columns are inside the struct `document`, so that no name can clash.
    """
    found = classified(stored(candidates(documents))).where("score > 0 AND NOT exact")
    number = F.struct("start", F.lit(4).alias("rank"), "end", F.lit("number").alias("kind"))
    added = stored(found.groupBy("doc_id").agg(F.collect_set(number).cast(LABELLED).alias("__added")))
    added = broadcast_if_small(added.withColumnRenamed("doc_id", "__added_id"), 100_000)
    whole = F.struct(*(documents[f"`{name}`"] for name in documents.columns))
    joined = with_exact_spans(documents.select("doc_id", "text", whole.alias("document")))
    joined = joined.join(added, F.col("doc_id").eqNullSafe(F.col("__added_id")), "left")
    every = F.sort_array(F.concat("exact_spans", F.coalesce("__added", F.array().cast(LABELLED))))
    return joined.withColumn("exact_spans", exact_spans()).withColumn("spans", every).drop("__added", "__added_id")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each personal span replaced by its kind, as in [EMAIL]."""
    found = with_personal_spans(documents)
    text = mask(F.col("text"), F.col("spans")).alias("text")
    return found.select(*(text if name == "text" else F.col(f"document.`{name}`") for name in documents.columns))
