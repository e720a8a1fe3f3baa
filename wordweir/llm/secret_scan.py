"""Detect credentials in text: a broad regex finds candidates, and a random forest filters out false positives.

The forest is compiled to a SQL expression, so a scan runs in a single pass in the JVM without shuffling text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wordweir.llm.tables import content_key, document_id, collect_top_values
from wordweir.llm.text import let, terms
from wordweir.session import scratch, new_work_path

REDACTED = "[SECRET]"
CONTEXT_CHARS = 40

# Matches a private key block, a value of 8+ characters after = or :, or a run of 16+ token characters.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?=\S{8})(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?<=[=:][ \t]{0,3}[\x22\x27]?)(?!//)[^\s\x22\x27=:,;]{8,}+={0,2}"
    r"|(?<![+/_-])[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+){0,2}(?:={1,2}(?![\w\x22\x27]))?(?!\p{L}))"
)
# Token prefixes of widely used services, and context keywords that indicate the type of a nearby value.
_PREFIXES = r"AKIA|ASIA|gh[pousr]_|glpat-|sk_live_|sk-|xox[abps]-|AIza|eyJ|-----BEGIN"
_CREDENTIAL_WORDS = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|bearer|auth"
)
_DIGEST_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|revision|integrity"
_PLACEHOLDER_WORDS = (
    r"example|your|xxxx|changeme|placeholder|dummy|redacted|secret\]|\$\{|<\w+>"
)


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner: its dictionary's character trigrams, and its trees as SQL over the feature vector ``x``.

    ``find`` and ``redact`` read ``text`` and the column named by ``path``: a file path, URL or source name. Null
    text yields no findings and a null path is treated as empty. Empty input returns an empty result.
    """

    triples: tuple[str, ...]
    trees: tuple[str, ...]
    threshold: float = 0.5

    def classify(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from ``value``, ``before``, ``after`` and ``path``."""
        return findings.withColumn(
            "score", F.expr(self._score("value", "before", "after", "path"))
        )

    def find(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret`` for every candidate.

        ``start`` (zero-based) and ``length`` are in code points. The matched values are not returned. Duplicate
        rows are reported once, and other columns are ignored.
        """
        df = docs.select(
            document_id(), content_key("text", path), "text", F.col(path).alias("path")
        )
        finding_sql = "struct(k AS k, length(gaps[k]) AS gap, length(value) AS length, {score} AS score)"
        candidates = df.select(
            "doc_id",
            "content_key",
            F.inline(F.expr(self._over_candidates(finding_sql, "{each}", "NULL"))),
        )
        end = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("doc_id", "content_key").orderBy("k")
        )
        is_secret = (F.col("score") >= self.threshold).alias("is_secret")
        return candidates.distinct().select(
            "doc_id",
            (end - F.col("length")).alias("start"),
            "length",
            "score",
            is_secret,
        )

    def redact(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Replace each secret with ``REDACTED``, keeping all rows and columns and updating ``n_chars`` if present."""
        segment_sql = f"concat(if({{score}} >= {self.threshold}D, '{REDACTED}', value), gaps[k + 1])"
        redacted_sql = self._over_candidates(
            segment_sql, "concat(gaps[0], array_join({each}, ''))", "text"
        )
        df = docs.select(F.struct("*").alias("row"), "text", F.col(path).alias("path"))
        df = df.select("row", F.explode(F.array(F.expr(redacted_sql))).alias("clean"))
        row = F.col("row").withField("text", F.col("clean"))
        if n_chars_type := dict(docs.dtypes).get("n_chars"):
            new_length = F.when(
                F.col("clean") != F.col("row.text"),
                F.length("clean").cast(n_chars_type),
            )
            row = row.withField("n_chars", new_length.otherwise(F.col("row.n_chars")))
        return df.select(row.alias("row")).select("row.*")

    def _score(self, value: str, before: str, after: str, path: str) -> str:
        features = _build_features_expr(self.triples, value, before, after, path)
        return let("x", features, f"({' + '.join(self.trees)}) / {len(self.trees)}")

    def _over_candidates(
        self, candidate_sql: str, result_sql: str, default_sql: str
    ) -> str:
        """Build SQL that maps ``candidate_sql`` over the candidates and substitutes the array into ``result_sql``.

        Each candidate ``value`` is between ``gaps[k]`` and ``gaps[k + 1]``. Text with no candidates evaluates to
        ``default_sql``.
        """
        scored_sql = candidate_sql.replace(
            "{score}", self._score("value", "gaps[k]", "gaps[k + 1]", "path")
        )
        body = result_sql.replace(
            "{each}", f"transform(found, (value, k) -> {scored_sql})"
        )
        body = let("gaps", f"split(text, r'{_CANDIDATE_PATTERN}')", body)
        return let(
            "found",
            f"regexp_extract_all(text, r'{_CANDIDATE_PATTERN}', 0)",
            f"if(size(found) > 0, {body}, {default_sql})",
        )


def get_frequent_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 24 letters, for use as a corpus-specific dictionary."""
    words = docs.select(F.explode(F.expr(terms("text"))).alias("word")).filter(
        F.length("word").between(3, 24)
    )
    word_counts = words.filter(~F.col("word").rlike(r"\p{N}")).groupBy("word").count()
    return collect_top_values(word_counts, "word", F.col("count"), size)


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    num_trees: int = 24,
    max_depth: int = 8,
    max_rows: int = 100_000,
    seed: int = 0,
) -> SecretScanner:
    """Train a random forest on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    Uses at most ``max_rows`` distinct findings, sampled and ordered by hash so the model does not depend on
    partitioning. Null strings are treated as empty and unlabelled rows are dropped. Raises ValueError if none remain.
    """
    trigrams = tuple(
        sorted(
            {
                word[k : k + 3].lower()
                for word in dictionary
                for k in range(len(word) - 2)
            }
        )
    )
    trigrams = tuple(filter(str.isalpha, trigrams))
    input_cols = ["value", "before", "after", "path"]
    labelled = findings.select(
        *input_cols, F.col("is_secret").cast("boolean").cast("double").alias("label")
    )
    sample = (
        labelled.dropna(subset="label")
        .distinct()
        .orderBy(F.xxhash64(*input_cols, "label"))
        .limit(max_rows)
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.4",
        seed=seed,
    )
    spark = findings.sparkSession
    model_path = new_work_path(spark, "secret-forest")
    with scratch(spark, "secret-findings") as materialize:
        vectors = materialize(
            sample.select(
                "label", F.expr(_build_features_expr(trigrams, *input_cols)).alias("x")
            )
        )
        if vectors.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        classifier.fit(
            vectors.coalesce(1).withColumn("features", array_to_vector("x"))
        ).save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    return SecretScanner(
        trigrams, tuple(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(num_trees))
    )


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    """Compile a saved subtree to SQL that returns the fraction of secrets in the leaf that ``x`` reaches."""
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
    condition = (
        f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    return f"if({condition}, {_tree_to_sql(nodes, tree_id, node.leftChild)}, {_tree_to_sql(nodes, tree_id, node.rightChild)})"


def _build_features_expr(
    trigrams: Sequence[str], value: str, before: str, after: str, path: str
) -> str:
    """Build SQL for a candidate's feature vector. Each feature takes time linear in the candidate's length."""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count(c.value, r'{pattern}') / greatest(length(c.value), 1)"

    def has_match(field: str, pattern: str) -> str:
        return f"int(c.{field} RLIKE r'{pattern}')"

    known_trigrams = ", ".join(f"'{trigram}'" for trigram in ("", *trigrams))
    matched_trigrams = f"filter(regexp_extract_all(lower(c.value), '(?=(...))', 1), triple -> triple IN ({known_trigrams}))"
    features = [
        "length(c.value)",
        # Character classes, and transitions between them.
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio(r"[^\p{L}\p{N}]"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        has_match("value", "(?i)^[0-9a-f-]+$"),
        has_match("value", f"^(?:{_PREFIXES})"),
        has_match("value", f"(?i){_PLACEHOLDER_WORDS}"),
        f"size({matched_trigrams}) / greatest(length(c.value) - 2, 1)",
        # Surrounding context.
        has_match("before", rf"(?i)(?:{_CREDENTIAL_WORDS})(?: is)?\W{{0,6}}$"),
        has_match("before", rf"(?i)\b(?:{_DIGEST_WORDS})\b"),
        has_match("before", r"[=:]\W{0,4}$"),
        has_match(
            "after", rf"(?i)\b(?:{_DIGEST_WORDS})\b|^\s+\S+\.(?:gz|zip|whl|jar)\b"
        ),
        # Source path.
        has_match("path", r"(?i)test|example|sample|fixture|docs?/|\.md$"),
        has_match("path", r"(?i)lock|\.sum$|changelog"),
        has_match("path", r"(?i)\.env|conf|settings|credential"),
    ]
    candidate = (
        f"struct(coalesce({value}, '') AS value, right(coalesce({before}, ''), {CONTEXT_CHARS}) AS before, "
        f"left(coalesce({after}, ''), {CONTEXT_CHARS}) AS after, coalesce(string({path}), '') AS path)"
    )
    return let(
        "c",
        candidate,
        f"array({', '.join(f'double({feature})' for feature in features)})",
    )
