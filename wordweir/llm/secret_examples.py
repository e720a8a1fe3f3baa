"""Default training data for the secret scanner, for teams that have no reviewed findings of their own yet.

All values are synthetic and derived from hashes: credentials in publicly documented formats, and common regex
false positives. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.llm.secret_scan import SecretScanner, get_frequent_words, train_scanner

# Common source code words that may be missing from a prose corpus.
PROGRAM_WORDS = (
    "abstract account application button cache client config connection controller create database default delete "
    "development element environment factory handler index internal library listener local manager message module "
    "network object production provider public request resource response server service session settings source "
    "static storage string system update user value version window"
).split()

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_CREDENTIAL_NAMES = (
    "password",
    "DB_PASSWORD",
    "token",
    "TOKEN",
    "api_key",
    "secret",
    "client_secret",
    "auth",
)
_PLAIN_NAMES = ("name", "host", "title", "class", "note", "id", "url", "version")
_ASSIGNMENTS = ("=", ' = "', ": ", '": "', '="', " = ")
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum = ",
    "md5=",
    "revision ",
    'etag: "',
    "hash ",
    "uuid: ",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "xxxxxxxxxxxxxxxx",
    "changeme",
    "${DB_PASSWORD}",
    "<placeholder>",
    "[SECRET]",
)
_PATHS = (
    "",
    "web",
    "src/app.py",
    "config/prod.yaml",
    ".env",
    "docs/setup.md",
    "tests/test_api.py",
)


def train_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Train a scanner on ``generate_example_findings``, using a dictionary built from the corpus to be scanned."""
    dictionary = [*PROGRAM_WORDS, *get_frequent_words(docs)]
    return train_scanner(
        generate_example_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_example_findings(
    spark: SparkSession, dictionary: Sequence[str], num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings for ``train_scanner``. Non-secret words are sampled from ``dictionary``."""
    salts = count()

    def random_int(upper_bound: int | str, *extra_inputs: str) -> str:
        return f"int(pmod(xxhash64({', '.join(['id', str(seed), str(next(salts)), *extra_inputs])}), {upper_bound}))"

    def choose_expr(*options: str) -> str:
        return f"elt(1 + {random_int(len(options))}, {', '.join(options)})"

    def choose_literal(texts: Sequence[str]) -> str:
        # Split ${...} across two literals to prevent Spark SQL variable substitution.
        return choose_expr(*(f"'{text}'".replace("${", "$' '{") for text in texts))

    def repeat_expr(
        expr: str, min_len: int, max_len: int, separator: str = "''"
    ) -> str:
        return f"array_join(transform(sequence(1, {min_len} + {random_int(max_len - min_len + 1)}), i -> {expr}), {separator})"

    def random_str(alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return repeat_expr(
            f"substr('{alphabet}', 1 + {random_int(len(alphabet), 'i')}, 1)",
            min_len,
            max_len or min_len,
        )

    def random_words(
        min_words: int, max_words: int, separator: str = "''", case: str = "lower"
    ) -> str:
        return repeat_expr(
            f"{case}(dictionary[{random_int('size(dictionary)', 'i')}])",
            min_words,
            max_words,
            separator,
        )

    prose = f"{random_words(2, 4, repr(' '))} || ' '"
    # Real credentials can also appear near a mention of a commit or checksum.
    digest_noise = f"if({random_int(4)} = 0, {choose_literal(_DIGEST_PREFIXES)} || {random_words(1, 1)} || ' ', '')"
    secret_context = f"{prose} || {digest_noise} || {choose_literal(_CREDENTIAL_NAMES)} || {choose_literal(_ASSIGNMENTS)}"
    plain_context = (
        f"{prose} || {choose_literal(_PLAIN_NAMES)} || {choose_literal(_ASSIGNMENTS)}"
    )
    service_token = choose_expr(
        f"{choose_literal(['AKIA', 'ASIA'])} || {random_str(ascii_uppercase + '234567', 16)}",
        f"{choose_literal(['ghp_', 'gho_', 'glpat-', 'sk_live_', 'sk-', 'AIza'])} || {random_str(_ALPHANUMERIC, 20, 48)}",
        f"'xoxb-' || {random_str(digits, 12)} || '-' || {random_str(_ALPHANUMERIC, 24)}",
        f"'eyJ' || concat_ws('.', {', '.join(random_str(_ALPHANUMERIC, 30, max_len) for max_len in (40, 90, 45))})",
        f"'-----BEGIN PRIVATE KEY----- ' || {random_str(_ALPHANUMERIC + '+/', 64, 200)} || ' -----END PRIVATE KEY-----'",
    )
    hexadecimal = choose_expr(
        random_str(_HEX, 16, 64), random_str(_HEX, 40), random_str(_HEX.upper(), 16, 40)
    )
    password = choose_expr(
        random_str(_ALPHANUMERIC + "!#%&*", 8, 20),
        random_str(_ALPHANUMERIC + "+/", 20, 44),
        random_str(_HEX, 10, 24),
    )
    foreign_word = random_str("aeiourstlnhcm", 16, 28)
    numbered_name = f"{random_words(3, 4)} || {random_str(digits, 1, 4)}"
    long_word = choose_expr(
        random_words(2, 5),
        f"initcap({random_words(2, 5)})",
        random_words(2, 5, case="upper"),
        foreign_word,
    )
    identifier = choose_expr(
        random_words(3, 5, case="initcap"),
        random_words(3, 5, choose_literal("_-/")),
        numbered_name,
    )
    uuid = f"concat_ws('-', {', '.join(random_str(_HEX, size) for size in (8, 4, 4, 4, 12))})"
    scenarios = [
        (True, choose_expr(prose, prose, secret_context), service_token),
        (True, choose_expr(prose, "''"), service_token),
        (True, secret_context, hexadecimal),
        (
            True,
            choose_expr(secret_context, secret_context, "'Authorization: Bearer '"),
            password,
        ),
        (False, choose_expr(prose, "''"), long_word),
        (False, choose_expr(prose, plain_context), choose_expr(long_word, identifier)),
        (
            False,
            f"{prose} || {choose_literal(('', *_DIGEST_PREFIXES))}",
            choose_expr(hexadecimal, hexadecimal, uuid),
        ),
        (
            False,
            choose_expr(prose, plain_context),
            choose_expr(
                random_str(digits, 8, 20),
                uuid,
                random_words(1, 3, choose_literal("._")),
            ),
        ),
        (
            False,
            choose_expr(secret_context, plain_context),
            choose_literal(_PLACEHOLDERS),
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {index} THEN struct({value} AS value, {before} AS before, {is_secret} AS is_secret)"
        for index, (is_secret, before, value) in enumerate(scenarios)
    )
    # Use explode so the dictionary appears in the plan only once. A literal would be inlined at every reference.
    base_df = spark.range(num_rows).withColumn(
        "dictionary", F.explode(F.array(F.split(F.lit(" ".join(dictionary)), " ")))
    )
    findings = base_df.selectExpr(
        f"inline(array(CASE id % {len(scenarios)} {when_clauses} END))",
        f"' ' || {prose} AS after",
        f"{choose_literal(_PATHS)} AS path",
    )
    in_lock_file = ~F.col("is_secret") & (F.pmod(F.xxhash64("value"), F.lit(8)) == 0)
    return findings.withColumn(
        "path", F.when(in_lock_file, "package-lock.json").otherwise(F.col("path"))
    )
