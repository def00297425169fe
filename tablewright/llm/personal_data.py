"""Personal data in texts, found by weak supervision with DataFrame functions only.

Patterns propose spans. Three labelers vote on each: its shape (regular expressions),
lists of known parts (gazetteer), and cue words before it (context). No labels exist, so
expectation-maximisation estimates how reliable each labeler is, and a logistic
regression learns from the resulting odds. Spans of the base kinds are exact by
definition and always stay; those of the other kinds stay if the classifier accepts them.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import documents, saved

#: Where spans of each kind may lie. Possessive quantifiers and the limits on where a
#: match may start keep the time in proportion to the text, also in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+",
    "name": r"(?<![\p{L}])(?:James|Mary|Robert|Patricia|Jennifer|Michael|Linda|David|Elizabeth|William|Barbara|Richard|Susan|Joseph|Jessica|Thomas|Karen|Sarah|Pierre|Marie|Hans|Juan|Carmen|Wolfgang)(?: \p{Lu}\p{Ll}++){1,2}",
}
BASE_KINDS = ("email", "ip", "card", "phone")
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Kind by kind, what a span looks like if it is what it seems.
SHAPES = {
    "email": r"^[A-Za-z0-9].*\.[A-Za-z]{2,24}$",
    "ip": r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[3-6]",
    "phone": r"^\+[1-9]",
    "secret": r"^([0-9A-Z]{20}|([0-9a-f]{2}){8,64}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).*)$",
    "name": r"^\S{3,} \S{3,}",
}
#: Known parts that speak for a span, and known examples and placeholders that speak against it.
LISTED = {
    "email": (r"^(info|contact|sales|support|office)@|@(gmail|yahoo|outlook|hotmail|proton)\.", r"(?i)^(user|name|someone|noreply)@"),
    "ip": (r"^(8\.8\.[48]\.[48]|1\.1\.1\.1)$", r"^(0|127|255|192\.0\.2|198\.51\.100|203\.0\.113)\."),
    "card": (r"^(4|5[1-5]|3[47])", r"^(4111|4242|5555)[ -]?(1111|4242|5555)"),
    "phone": (r"^\+(1|33|34|44|49)\b", r"555[ -]?0000|1234567"),
    "secret": (r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk_live_)", r"(?i)example|changeme|xxxx|0000000000|1234567890"),
    "name": (r"^\S+ (Smith|Johnson|Williams|Brown|Jones|Miller|Davis|Martin|Dubois|Schmidt|Weber|Garcia|Lopez)", r" (Street|Avenue|Island|University|River)"),
}
#: Words shortly before a span that speak for it, and against it.
CUES = {
    "email": ("mail|contact|write to", "git clone"),
    "ip": (r"\bip\b|address|server|host", r"version|release|\bv$"),
    "card": ("card|visa|payment", "isbn|order|serial"),
    "phone": ("phone|call|tel|mobile|fax", "version"),
    "secret": ("token|password|passwd|secret|key|credential", "sha|commit|checksum|hash|uuid"),
    "name": (r"\bname|\bmr|\bmrs|\bms|\bdr|dear|signed|sincerely|contact", "hotel|saint|king|queen"),
}
CUE_CHARS = 30
VOTES = ("shape", "listed", "cue")
FEATURES = (*VOTES, "length", "digits", *(f"is_{k}" for k in PATTERNS))
_FOUND = "array<struct<start:int,end:int,span:string,before:string>>"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    """The checks that a match must pass beyond its pattern."""
    if kind == "ip":
        return span.rlike(rf"^{_PART}(\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(span)).between(16, 19) & F.call_function("luhn_check", _digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(8, 15)
    return F.lit(True)


def _places(matches: Column, between: Column) -> Column:
    """Where each match lies, from the matches and the texts between them."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("span"), F.lower(F.right(pair["between"], F.lit(CUE_CHARS))).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(b.alias("between"), m.alias("match")))
    return F.aggregate(pairs, zero, add, lambda state: state["found"])


def _vote(text: Column, words: tuple[str, str]) -> Column:
    return F.when(text.rlike(words[1]), -1).when(text.rlike(words[0]), 1).otherwise(0)


def _judged_spans(kind: str, number: int, text: Column) -> Column:
    """The spans of one kind, from its matches in the column `_kind`."""

    def judged(s: Column) -> Column:
        votes = [F.when(s["span"].rlike(SHAPES[kind]), 1).otherwise(-1), _vote(s["span"], LISTED[kind]), _vote(s["before"], CUES[kind])]
        length = F.least(F.floor(F.length(s["span"]) / 8), F.lit(8)).cast("int")
        digits = F.round(F.length(_digits(s["span"])) * 4 / F.length(s["span"])).cast("int")
        named = zip(("number", "start", "end", *VOTES, "length", "digits"), (F.lit(number), s["start"], s["end"], *votes, length, digits), strict=True)
        return F.struct(F.lit(kind).alias("kind"), *(c.alias(n) for n, c in named))

    matches = F.col(f"_{kind}")
    found = F.filter(_places(matches, F.split(text, PATTERNS[kind], -1)), lambda s: _valid(kind, s["span"]))
    return F.when(F.size(matches) > 0, F.transform(found, judged)).otherwise(F.array())


def propose_spans(docs: DataFrame) -> DataFrame:
    """`docs` with `proposed`, an array of spans with kind, place, votes and features.

    Places count code points of `text` from 0, the end exclusive. A null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    need = {"email": "@", "phone": "+"}
    matches = {f"_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}
    matches = {c: F.when(text.contains(need[c[1:]]), m) if c[1:] in need else m for c, m in matches.items()}
    kinds = [_judged_spans(kind, number, text) for number, kind in enumerate(PATTERNS)]
    return docs.withColumns(matches).withColumn("proposed", F.concat(*kinds)).drop(*matches)


def estimate_odds(patterns: DataFrame, rounds: int = 25) -> DataFrame:
    """`patterns` (votes, kind and number of spans `n`) with `odds`, the chance that such
    spans are real. Expectation-maximisation over two classes: `n` and the chances give
    each labeler's rates of votes per class, which give the chances anew. It starts from
    the belief that votes are mostly right. A labeler that turns out to be worse than chance
    counts as one that knows nothing, since labelers that rarely agree would else be read
    the wrong way round."""
    rates = {(v, vote, real): 0.2 if vote == 0 else 0.6 if (vote > 0) == real else 0.2 for v in VOTES for vote in (-1, 0, 1) for real in (True, False)}
    prior = 0.5

    def odds() -> Column:
        sides = []
        for real, share in ((True, prior), (False, 1 - prior)):
            parts = [F.lit(math.log(share))]
            for v in VOTES:
                parts.append(F.when(F.col(v) < 0, math.log(rates[v, -1, real])).when(F.col(v) > 0, math.log(rates[v, 1, real])).otherwise(math.log(rates[v, 0, real])))
            sides.append(sum(parts[1:], parts[0]))
        return 1 / (1 + F.exp(sides[1] - sides[0]))

    for _ in range(rounds):
        weight = {True: F.col("n") * F.col("odds"), False: F.col("n") * (1 - F.col("odds"))}
        sums = [F.sum(w).alias(str(real)) for real, w in weight.items()]
        sums += [F.sum(F.when(F.col(v) == vote, weight[real]).otherwise(0.0)).alias(f"{v} {vote} {real}") for v, vote, real in rates]
        row = patterns.withColumn("odds", odds()).agg(*sums).first()
        new = (row["True"] + 1) / (row["True"] + row["False"] + 2)
        rates = {(v, vote, real): (row[f"{v} {vote} {real}"] + 1) / (row[str(real)] + 3) for v, vote, real in rates}
        for v in VOTES:
            if any((rates[v, vote, True] < rates[v, vote, False]) == (vote > 0) for vote in (-1, 1)):
                rates |= {(v, vote, real): (rates[v, vote, True] + rates[v, vote, False]) / 2 for vote in (-1, 0, 1) for real in (True, False)}
        prior, moved = new, abs(new - prior)
        if moved < 1e-4:
            break
    return patterns.withColumn("odds", odds())


def learn_span_classifier(docs: DataFrame) -> dict[str, float]:
    """Weights of the span classifier by feature, and its `intercept`, learned from the
    votes on all spans of `docs`. Without any span, it accepts none."""
    spans = propose_spans(docs.select("text")).select(F.explode("proposed").alias("s")).select("s.kind", *(f"s.{f}" for f in (*VOTES, "length", "digits")))
    patterns = saved(spans.groupBy(*spans.columns).agg(F.count("*").alias("n")).coalesce(1), "span-votes")
    if patterns.isEmpty():
        return dict.fromkeys(FEATURES, 0.0) | {"intercept": -1.0}
    judged = estimate_odds(patterns).withColumns({f"is_{k}": (F.col("kind") == k).cast("int") for k in PATTERNS})
    both = judged.withColumns({"label": F.lit(1.0), "weight": F.col("n") * F.col("odds")}).union(judged.withColumns({"label": F.lit(0.0), "weight": F.col("n") * (1 - F.col("odds"))}))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(both)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
    return dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)) | {"intercept": model.intercept}


def find_personal_data(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """`docs` with `spans`: an array of the kind, start and end of all personal data in
    `text`, by kind and start. Columns named `spans` or `proposed` are replaced."""

    def accepted(s: Column) -> Column:
        score = F.lit(weights["intercept"])
        for f in FEATURES:
            value = (s["kind"] == f[3:]).cast("int") if f.startswith("is_") else s[f]
            score = score + value * F.lit(weights[f])
        return s["kind"].isin(*BASE_KINDS) | (score >= 0)

    spans = F.transform(F.filter("proposed", accepted), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return propose_spans(docs.drop("spans", "proposed")).withColumn("spans", spans).drop("proposed")


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` by its kind in square brackets. Of spans that
    overlap, the first gives the kind. `n_chars`, if there, counts the new text."""
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        part = F.when(s["start"] >= state["at"], F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], -s["end"]).alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))

    whole = F.aggregate(by_place, zero, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    masked = found.withColumn("text", F.when(F.size("spans") > 0, whole).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in found.columns else masked


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and places of all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_personal_data(docs, learn_span_classifier(docs)).drop("text")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
