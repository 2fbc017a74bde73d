"""Personal data in texts: sure finds by rule, doubtful ones by boosted trees.

Strict patterns with their checks (address parts, check digits, digit counts)
give the spans that always count.  Looser patterns propose further, overlapping
ones: an address with "(at)", a telephone number without its plus.  Those that a
check refuses (a card number with a wrong digit, a date) are dropped.
Gradient-boosted trees judge the others by the form of the span and the text
around it.  The trees learn from the sure finds, as they stand and rewritten in
the looser forms, against the candidates that a check refuses.  A proposal is
accepted from the lowest probability at which enough accepted candidates of a
held-back part were sure finds.

The trees are written out as one SQL expression, so the search itself is
built-in functions only.  Offsets count code points; null texts count as empty.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.sampling import bounded_sample
from playlens.llm.storage import save
from playlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Leftmost matches of each kind.  Possessive repeats and the look behind keep
#: long runs of letters or digits linear; neither changes what is found.
SURE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])[(0-9][ ().0-9-]{6,24}[0-9](?![0-9A-Za-z])",
}
#: A character that one of the kinds must have.
HINT = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"[0-9]"}

_DIGITS = "regexp_replace(m.found, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> total
    + CASE WHEN (length({_DIGITS}) - i) % 2 = 0 THEN CAST(substring({_DIGITS}, i, 1) AS INT)
      ELSE CAST(substring('0246813579', CAST(substring({_DIGITS}, i, 1) AS INT) + 1, 1) AS INT) END) % 10 = 0"""
CHECKS = {
    "email": "true",
    "ip": "forall(split(m.found, '[.]'), part -> length(ltrim('0', part)) <= 3 AND CAST(right(part, 3) AS INT) <= 255)",
    "card": _LUHN,
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}
#: Proposals are also refused if they read as a date, a decimal number or an IP address.
LOOSE_CHECKS = CHECKS | {
    "phone": CHECKS["phone"] + r""" AND NOT m.found RLIKE '^(?:[0-9]{4}([.-])[0-9]{1,2}[.-][0-9]{1,2}(?![0-9.-])
        |[0-9]{1,2}([.-])[0-9]{1,2}[.-][0-9]{4}(?![0-9.-])|[0-9]+[.][0-9]+$|[0-9]+(?:[.][0-9]+){3}$)'""".replace("\n        ", "")
}
#: Sure finds as they look in a looser form.
REWRITTEN = {"email": "replace(m.found, '@', ' (at) ')", "phone": "ltrim('+', m.found)"}

#: What the trees see of a candidate ``m``: its form, then the text around it.
FEATURES = {
    "n_chars": "length(m.found)",
    "n_digits": f"length({_DIGITS})",
    "n_separators": "length(regexp_replace(m.found, '[^ ().-]', ''))",
    "n_runs": "size(split(m.found, '[^0-9]+'))",
    "has_at": "CAST(m.found LIKE '%@%' AS INT)",
    "n_kinds_of_digit": f"size(array_distinct(split({_DIGITS}, '')))",
    "after_letter": "CAST(m.before RLIKE '[A-Za-z=:\"]$' AS INT)",
    "after_number": "CAST(m.before RLIKE '[0-9] ?$' AS INT)",
    "after_word_for_it": "CAST(m.before RLIKE '(?i)(phone|tel|call|fax|mobile|mail|contact|card|visa|account)' AS INT)",
    "before_letter": "CAST(m.after RLIKE '^[A-Za-z\"]' AS INT)",
}
SAMPLE_DOCS = 20_000
TREES, DEPTH = 10, 3
#: Share of sure finds among accepted candidates that sets the threshold.
PRECISION = 0.98


def _found(text: str, kind: str, pattern: str) -> tuple[Column, str]:
    """The matches with the text between them, and SQL that turns both into spans."""
    parts = f"""aggregate(sequence(0, size(hits) - 1), named_struct('at', 0, 'out', CAST(array() AS
        ARRAY<STRUCT<kind: STRING, start: INT, end: INT, found: STRING, before: STRING, after: STRING>>)),
        (s, i) -> named_struct('at', s.at + length(gaps[i]) + length(hits[i]), 'out', array_append(s.out, named_struct(
            'kind', '{kind}', 'start', s.at + length(gaps[i]), 'end', s.at + length(gaps[i]) + length(hits[i]),
            'found', hits[i], 'before', right(gaps[i], 24), 'after', left(gaps[i + 1], 2)))), s -> s.out)"""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    both = F.when(F.col(text).rlike(HINT[kind]), F.array(F.struct(hits.alias("hits"), gaps.alias("gaps"))))
    with_hits = F.filter(both, lambda b: F.size(b["hits"]) > 0)
    inner = parts.replace("hits", "b.hits").replace("gaps", "b.gaps")
    return with_hits, inner


def _spans(rows: DataFrame, name: str, patterns: dict[str, str]) -> DataFrame:
    """Adds the array ``name`` of the matches of all patterns, in the kinds' order."""
    for kind, pattern in patterns.items():
        matches, offsets = _found("_text", kind, pattern)
        rows = rows.withColumn(f"_{kind}", matches)
        rows = rows.withColumn(f"_{kind}", F.expr(f"flatten(coalesce(transform(_{kind}, b -> {offsets}), array()))"))
    joined = F.concat(*[f"_{kind}" for kind in patterns])
    return rows.withColumn(name, joined).drop(*[f"_{kind}" for kind in patterns])


def _by_kind(sql: dict[str, str]) -> str:
    return "CASE " + " ".join(f"WHEN m.kind = '{kind}' THEN {value}" for kind, value in sql.items()) + " END"


def _checked(array: str) -> str:
    """Keeps the matches that pass the check of their kind."""
    return f"filter({array}, m -> {_by_kind(CHECKS)})"


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, sure, doubtful``: spans by rule, and proposals that overlap none of them."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = _spans(_spans(rows, "sure", SURE), "doubtful", LOOSE).drop("_text")
    rows = rows.withColumn("sure", F.expr(_checked("sure")))
    apart = "filter(doubtful, m -> NOT exists(sure, s -> s.start < m.end AND m.start < s.end))"
    return rows.withColumn("doubtful", F.when(F.size("doubtful") > 0, F.expr(apart)).otherwise(F.col("doubtful")))


def _tree_sql(node, names: list[str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{float(node.prediction())!r}D"
    split = node.split()
    test = f"{names[split.featureIndex()]} <= {float(split.threshold())!r}D"
    return f"CASE WHEN {test} THEN {_tree_sql(node.leftChild(), names)} ELSE {_tree_sql(node.rightChild(), names)} END"


def learn(docs: DataFrame, rows: int = SAMPLE_DOCS) -> str | None:
    """The condition, on a candidate ``m``, under which a proposal is accepted.

    Learned from at most ``rows`` documents; ``None`` if they hold only sure
    finds or only refused candidates.
    """
    found = candidates(bounded_sample(docs, "doc_id", rows))
    same = ", ".join(f"'{name}', m.{name}" for name in ("kind", "start", "end"))
    loose = f"named_struct({same}, 'found', {_by_kind(REWRITTEN)}, 'before', m.before, 'after', m.after)"
    both = F.expr(
        "concat(transform(filter(sure, m -> m.kind != 'ip'), m -> named_struct('label', 1.0D, 'm', m)),"
        f" transform(filter(sure, m -> m.kind IN ('email', 'phone')), m -> named_struct('label', 1.0D, 'm', {loose})),"
        f" transform(filter(doubtful, m -> NOT {_by_kind(LOOSE_CHECKS)}), m -> named_struct('label', 0.0D, 'm', m)))"
    )
    examples = found.select("doc_id", F.inline(both)).select(
        "doc_id", "label", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    )
    examples = save(examples)
    back = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    if examples.where(~back).select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors.where(~back))
    names = [f"({sql})" for sql in FEATURES.values()]
    weighted = zip(model.treeWeights, model.trees)
    margin = " + ".join(f"{float(w)!r}D * ({_tree_sql(tree._java_obj.rootNode(), names)})" for w, tree in weighted)

    return _threshold(model, vectors.where(back), margin)


def _threshold(model, held_back: DataFrame, margin: str) -> str | None:
    """Accepts from the lowest probability at which enough held-back candidates are sure finds."""
    bins = (
        model.transform(held_back)
        .groupBy(F.round(vector_to_array("probability")[1], 2).alias("p"))
        .agg(F.sum("label").alias("sure"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("p"))
        .collect()
    )
    sure = n = 0.0
    lowest = None
    for row in bins:
        sure, n = sure + row.sure, n + row.n
        if sure >= PRECISION * n:
            lowest = row.p
    if lowest is None:
        return None
    return f"1 / (1 + exp(-2 * ({margin}))) >= {max(0.5, lowest)!r}D"


def find_personal_data(docs: DataFrame, accept: str | None) -> DataFrame:
    """``doc_id``, the array ``spans`` of all accepted spans, and ``sure`` of those by rule."""
    found = candidates(docs)
    if accept is None:
        return found.select("doc_id", "sure", F.col("sure").alias("spans"))
    added = F.when(F.size("doubtful") > 0, F.expr(f"filter(doubtful, m -> {_by_kind(LOOSE_CHECKS)} AND {accept})")).otherwise(F.col("doubtful"))
    return found.select("doc_id", "sure", F.concat("sure", added).alias("spans"))


def _listed(array: str) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    order = "CASE " + " ".join(f"WHEN m.kind = '{k}' THEN {i}" for i, k in enumerate(KINDS)) + " END"
    return F.expr(
        f"array_join(transform(sort_array(transform({array}, m -> struct({order} AS o, m.start AS s, m.end AS e, m.kind AS k))),"
        " m -> concat_ws(':', m.k, m.s, m.e)), ',')"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn(docs))
    counts = [F.expr(f"CAST(size(filter(spans, m -> m.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("sure"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
