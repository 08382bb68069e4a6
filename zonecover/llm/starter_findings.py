"""Synthetic labelled findings to bootstrap secret scanning until reviewed findings are available.

Real credentials cannot be shipped, so each finding combines a fake, hash-derived value of a given
kind with a line template and file path where such a value would typically appear.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.llm.secrets import CODE_WORDS, find_candidates

N_FINDINGS = 12_000

# Templates that assign a value to a name.
_QUOTED_TEMPLATES = ('%s = "%s"', '"%s": "%s",', "%s = '%s';", "<%1$s>%2$s</%1$s>")
_SETTING_TEMPLATES = (*_QUOTED_TEMPLATES, "%s=%s", "%s=%s", "%s: %s", "--%s %s")
_SAMPLE_TEMPLATES = ('%s = "%s"  # example only', "%s: %s (fake)", "%s=%s // for tests")
# Templates that use the value but not the name.
_HEADER_TEMPLATES = ("Authorization: Bearer %2$s", "with Basic %2$s")
_URL_TEMPLATES = ("postgres://app:%2$s@db/main",)
_OTHER_TEMPLATES = ("%2$s", "(%2$s)", "%2$s.", 'title = "%2$s"', "see: %2$s")
_COMMIT_TEMPLATES = ("commit %2$s",)

_PASSWORD_NAMES = (
    "password",
    "MAIL_PASSWD",
    "spring.datasource.password",
    "adminPwd",
    "pass_live",
)
_TOKEN_NAMES = ("token", "client_secret", "accessToken", "BOT_TOKEN_MAIN", "auth")
_KEY_NAMES = (
    "API_KEY",
    "AWS_SECRET_ACCESS_KEY",
    "signingKey",
    "key",
    "app.key.current",
)
_SECRET_NAMES = _PASSWORD_NAMES + _TOKEN_NAMES + _KEY_NAMES
_NON_SECRET_NAMES = (
    *("sha256", "request_id", "checksum", "ETag", "version", "CONTAINER_IMAGE_DIGEST"),
    *(
        "key_id",
        "password_hash",
        "passwordHint",
        "token_type",
        "secretName",
        "API_KEY_FILE",
    ),
    *("sort_key", "IdempotencyKey", "PARTITION_KEY", "host.pub.key", "next_page_token"),
)

_CONFIG_PATHS = ("deploy/.env", "config/production.yml", "home/credentials")
_SAMPLE_PATHS = ("tests/test_login.py", "examples/client.js", "fixtures/users.json")
_OTHER_PATHS = ("", "web", "src/main.py", "notes.txt")
_PRODUCTION_PATHS = _CONFIG_PATHS + _OTHER_PATHS
_ALL_PATHS = _PRODUCTION_PATHS + _SAMPLE_PATHS

# Each case is (value kinds, names, line templates, file paths, is_secret label).
_CASES = (
    (
        "random",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _HEADER_TEMPLATES + _URL_TEMPLATES,
        _ALL_PATHS,
        True,
    ),
    (
        "random",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _HEADER_TEMPLATES,
        _OTHER_PATHS,
        True,
    ),
    ("random", _SECRET_NAMES, _OTHER_TEMPLATES, _CONFIG_PATHS, True),
    (
        "issued",
        _SECRET_NAMES + _NON_SECRET_NAMES,
        _SETTING_TEMPLATES + _OTHER_TEMPLATES,
        _ALL_PATHS,
        True,
    ),
    (
        "password",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _URL_TEMPLATES,
        _PRODUCTION_PATHS,
        True,
    ),
    (
        "password weak weak",
        _PASSWORD_NAMES,
        _SETTING_TEMPLATES + _URL_TEMPLATES,
        _PRODUCTION_PATHS,
        True,
    ),
    ("phrase weak", _PASSWORD_NAMES, _QUOTED_TEMPLATES, _PRODUCTION_PATHS, True),
    (
        "password weak",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _URL_TEMPLATES,
        _SAMPLE_PATHS,
        False,
    ),
    ("random password", _SECRET_NAMES, _SAMPLE_TEMPLATES, _ALL_PATHS, False),
    (
        "random",
        _NON_SECRET_NAMES,
        _SETTING_TEMPLATES + _COMMIT_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
    (
        "random password weak phrase",
        _NON_SECRET_NAMES,
        _SETTING_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
    (
        "random password",
        _SECRET_NAMES,
        _OTHER_TEMPLATES,
        _OTHER_PATHS + _SAMPLE_PATHS,
        False,
    ),
    (
        "placeholder",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _URL_TEMPLATES + _OTHER_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
    (
        "setting placeholder",
        _SECRET_NAMES,
        _SETTING_TEMPLATES + _URL_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
    ("setting message", _PASSWORD_NAMES, _SETTING_TEMPLATES, _ALL_PATHS, False),
    (
        "setting message phrase",
        _TOKEN_NAMES + _KEY_NAMES,
        _SETTING_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
    (
        "wording",
        _SECRET_NAMES + _NON_SECRET_NAMES,
        _SETTING_TEMPLATES + _OTHER_TEMPLATES,
        _ALL_PATHS,
        False,
    ),
)

# Maximum number of hex digits that Spark encodes as Base64 without inserting a line break.
_ONE_LINE_OF_BASE64 = 114


def generate_starter_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = CODE_WORDS,
    n_findings: int = N_FINDINGS,
) -> DataFrame:
    """Generate training rows for ``train_secret_model`` from ``n_findings`` synthetic lines.

    ``dictionary`` supplies the words used in the values and the surrounding text.
    """
    vocabulary = F.split(F.lit(" ".join(dictionary)), " ")
    digest = F.left(
        F.sha2(F.col("doc_id").cast("string"), 512), F.lit(_ONE_LINE_OF_BASE64)
    )
    seeds_df = spark.range(n_findings, numPartitions=1).toDF("doc_id")
    seeds_df = seeds_df.withColumns(
        {
            "hexadecimal": digest,
            "base64": F.base64(F.unhex(digest)),
            "words": F.array(
                *(
                    vocabulary[_random_index(f"word {n}", len(dictionary))]
                    for n in range(4)
                )
            ),
        }
    )
    case_index = (F.col("doc_id") % len(_CASES)).cast("int")
    kinds, names, templates, paths, labels = zip(*_CASES)

    def sample_case_option(
        salt: str, options_by_case: Sequence[Sequence[str]]
    ) -> Column:
        options = F.split(
            _option_at(case_index, list(map("\t".join, options_by_case))), "\t"
        )
        return options[_random_index(salt, F.size(options))]

    value = _option_at(
        case_index,
        [
            _random_choice("kind", list(map(F.col, case_kinds.split())))
            for case_kinds in kinds
        ],
    )
    line = F.printf(
        sample_case_option("line", templates), sample_case_option("name", names), value
    )
    text = F.concat_ws(" ", F.col("words")[2], line, F.col("words")[3])
    files_df = seeds_df.withColumns(_build_values_by_kind()).select(
        "doc_id", text.alias("text"), sample_case_option("path", paths).alias("path")
    )
    # A long name can also be detected as a candidate, but only its value can be a secret.
    is_name = F.contains(sample_case_option("name", names), F.col("candidate"))
    return find_candidates(files_df, "path").withColumn(
        "is_secret", _option_at(case_index, labels) & ~is_name
    )


def _build_values_by_kind() -> dict[str, Column]:
    """Build one synthetic value column per kind from each row's digest and random words."""
    word1, word2, word3, word4 = (F.col("words")[n] for n in range(4))
    hexadecimal = F.col("hexadecimal")
    base64 = F.col("base64")
    alphanumeric = F.translate(base64, "+/", "")

    def truncate(value: Column, *lengths: int) -> Column:
        return F.left(value, _random_choice("length", lengths))

    random_tokens = [
        truncate(hexadecimal, 24, 32, 40, 64),
        F.upper(truncate(hexadecimal, 32, 40)),
        truncate(base64, 24, 40, 44, 64),
        truncate(alphanumeric, 20, 32, 48),
        F.regexp_replace(
            hexadecimal, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
    ]
    pem_template = (
        "-----BEGIN %1$sPRIVATE KEY-----\n%3$s%2$s\n%2$s\n-----END %1$sPRIVATE KEY-----"
    )
    encryption_headers = F.format_string(
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,%s\n\n", random_tokens[1]
    )
    pem_headers = _random_choice("headers", ["", encryption_headers])
    issued_credentials = [
        F.concat(F.lit("AKIA"), F.upper(truncate(alphanumeric, 16))),
        # A key with no digits must not be mistaken for a long uppercase identifier.
        F.concat(
            F.lit("AKIA"),
            F.upper(truncate(F.regexp_replace(base64, "[^A-Za-z]", ""), 16)),
        ),
        F.concat(
            _random_choice(
                "issuer", ["ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza"]
            ),
            truncate(alphanumeric, 24, 36, 48),
        ),
        F.format_string("eyJ%1$.20s.eyJ%1$s.%2$.43s", alphanumeric, F.reverse(base64)),
        F.format_string(
            pem_template,
            _random_choice("algorithm", ["", "RSA ", "OPENSSH "]),
            base64,
            pem_headers,
        ),
    ]
    passwords = [
        truncate(alphanumeric, 10, 12, 16),
        truncate(hexadecimal, 12, 16, 20),
        truncate(F.translate(hexadecimal, "abc", ""), 12, 16, 20),
        F.format_string(
            "%s%d!%.3s", F.initcap(word1), _random_index("number", 10_000), base64
        ),
        F.overlay(
            truncate(alphanumeric, 10, 12, 16),
            _random_choice("sign", ",;&@<>"),
            1 + _random_index("place", 9),
        ),
    ]
    weak_passwords = [
        F.concat(truncate(alphanumeric, 3, 4, 5, 6, 7), _random_index("number", 10)),
        truncate(F.regexp_replace(alphanumeric, "^(..)[^0-9]*", "$1"), 5, 6, 7, 8),
        F.concat(truncate(F.reverse(word1), 4, 6, 8), _random_index("number", 100)),
        F.concat(truncate(F.reverse(word1), 5, 6, 7), _random_index("number", 10)),
        F.format_string(
            "%s%d!", F.initcap(F.reverse(word2)), _random_index("number", 3000)
        ),
    ]
    passphrase_words = [F.reverse(word1), word2, F.reverse(word3), F.reverse(word4)]
    passphrases = [
        F.concat_ws(" ", *passphrase_words),
        F.concat_ws(
            " ",
            *passphrase_words,
            F.concat(_random_index("number", 100), _random_choice("sign", "!?#")),
        ),
        F.initcap(
            F.concat_ws(" ", *passphrase_words[1:], _random_index("number", 3000))
        ),
    ]
    messages = [
        F.format_string("Enter your %s %s", word1, word2),
        F.format_string(
            "The password must have %d %s", _random_index("number", 20), word1
        ),
        F.format_string("Invalid %s, please %s %s.", word1, word2, word3),
    ]
    settings = [
        word1,
        F.initcap(word2),
        truncate(F.reverse(word3), 1, 2, 3, 4),
        F.concat_ws("_", word1, word2),
        F.concat(word1, F.initcap(word2)),
        _random_index("number", 1000).cast("string"),
        _random_choice(
            "constant", ["null", "None", "true", "false", "yes", "{", "[]", "...", "|"]
        ),
        F.upper(F.format_string("$%s_%s", word1, word2)),
        F.format_string("/%s/%s.pem", word1, word2),
        F.format_string("%s.%s(", word1, word2),
    ]
    placeholders = [
        F.format_string("your_%s_%s_here", word1, word2),
        F.format_string("<%s_%s>", word1, word2),
        F.upper(F.format_string("${%s_%s}", word1, word2)),
        F.format_string("%s.%s.%s()", word1, word2, word3),
        F.repeat(
            _random_choice("filler", "xX0*"), _random_choice("length", [3, 8, 20, 40])
        ),
        F.concat(
            _random_choice("issuer", ["AKIA", "ghp_", "sk-"]),
            F.repeat(_random_choice("filler", "xX"), 20),
        ),
        _random_choice(
            "placeholder",
            ["changeme", "password", "undefined", "REPLACE_ME", "[REDACTED]"],
        ),
    ]
    benign_strings = [
        F.concat(word1, word2, word3, word4),
        F.reverse(F.concat(word1, word2, word3, word4)),
        F.upper(F.concat(word1, F.reverse(word2), word3, word4)),
        F.concat(*map(F.initcap, [word1, word2, word3, word4])),
        F.format_string(
            "%s.%s%s%s", word1, word2, _random_choice("sign", ",;&@"), word3
        ),
        F.format_string(
            "%s/%s-%s/%s_%d.html",
            word1,
            word2,
            word3,
            word4,
            _random_index("number", 100),
        ),
        F.format_string(
            "%d-01-%02dT12:00:00",
            1990 + _random_index("number", 40),
            1 + _random_index("day", 28),
        ),
        truncate(F.translate(hexadecimal, "abcdef", ""), 8, 12, 24),
    ]
    options_by_kind = {
        "random": random_tokens,
        "issued": issued_credentials,
        "password": passwords,
        "weak": weak_passwords,
        "phrase": passphrases,
        "message": messages,
        "setting": settings,
        "placeholder": placeholders,
        "wording": benign_strings,
    }
    return {
        kind: _random_choice("value", options)
        for kind, options in options_by_kind.items()
    }


def _random_index(salt: str, n_options: Column | int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(n_options)).cast("int")


def _random_choice(salt: str, options: Sequence) -> Column:
    return _option_at(_random_index(salt, len(options)), options)


def _option_at(index: Column, options: Sequence) -> Column:
    return F.array(*map(F.lit, options))[index]
