"""Test secret detection and redaction. All credentials are fake; generated ones use a seeded RNG."""

import hashlib
import re
import string
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    uses_python_udf,
)
from tests.support import values
from zonecover.llm import secrets
from zonecover.llm.secrets import (
    find_candidates,
    find_secrets,
    redact_secrets,
    train_secret_model,
)
from zonecover.llm.starter_findings import generate_starter_findings

HEXADECIMAL = string.hexdigits[:16]
ALPHANUMERIC = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def trained(spark):
    """Return the model, the random forest it was exported from, and sample training examples."""
    captured = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(classifier, training_df):
        captured.extend([original_fit(classifier, training_df), training_df.take(200)])
        return captured[0]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RandomForestClassifier, "fit", fit_spy)
        return train_secret_model(generate_starter_findings(spark)), *captured


@pytest.fixture(scope="module")
def model(trained):
    return secrets.SecretModel.from_json(trained[0].to_json())


def random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def generate_secret_cases(rng: Random) -> list[tuple[str, str, bool]]:
    """Return test cases as (line template, value, is_secret) tuples."""
    body = "\n".join(random_string(rng, ALPHANUMERIC + "+/", 64) for _ in range(9))
    return [
        ('token = "{}"', random_string(rng, HEXADECIMAL, 40), True),
        ('TOKEN = "{}"!!', random_string(rng, HEXADECIMAL, 40).upper(), True),
        ("export STORAGE_SECRET_KEY={}", random_string(rng, ALPHANUMERIC, 40), True),
        ("mysql://root:{}@host/db", random_string(rng, ALPHANUMERIC, 14), True),
        ("{}", "ghp_" + random_string(rng, ALPHANUMERIC, 36), True),
        (
            "{}",
            f"-----BEGIN EC PRIVATE KEY-----\n{body}\n-----END EC PRIVATE KEY-----",
            True,
        ),
        ("fixed in commit {}", random_string(rng, HEXADECIMAL, 40), False),
        ('"md5": "{}"', random_string(rng, HEXADECIMAL, 32), False),
        ('api_key = "{}"', "insert_your_token_here", False),
        ("password={}", "x" * rng.randint(8, 30), False),
        ("class {}", "AbstractConnectionFactoryProvider", False),
        ("{}", generate_text(rng, 9).replace(" ", ""), False),
    ]


def test_detects_held_out_secrets_and_ignores_hard_negatives(spark, model):
    rng = Random(0)
    texts = []
    positives = set()
    negatives = set()
    for template, value, is_secret in (
        case for _ in range(25) for case in generate_secret_cases(rng)
    ):
        text = f"{generate_text(rng, 20, 'fr')} {template.format(value)} {generate_text(rng, 5)}"
        digest = hashlib.sha256(value.encode()).hexdigest()
        (positives if is_secret else negatives).add(
            (len(texts), text.index(value), len(value), digest)
        )
        texts.append(text)
    scored_df = find_secrets(create_documents_df(spark, texts), model, min_score=0)
    rows = values(scored_df, "doc_id", "start", "length", "secret_sha256", "score")
    detected = {row[:4] for row in rows if row[4] >= secrets.MIN_SCORE}
    assert {row[:4] for row in rows} >= positives | negatives
    assert len(detected & positives) >= 0.98 * len(positives)
    assert len(detected - positives) <= 0.02 * len(negatives)
    assert not uses_python_udf(scored_df)


def test_path_distinguishes_test_fixture_from_production_config(spark, model):
    text = 'password = "Winter7391!kQz"'
    docs_df = create_documents_df(
        spark, [{"text": text, "source": path} for path in ("tests/a.py", "prod.env")]
    )
    assert values(find_secrets(docs_df, model), "path") == ["prod.env"]


def test_model_learns_from_custom_labels(spark):
    rng = Random(1)
    lines = [
        f"{name} = {random_string(rng, HEXADECIMAL, 32)}"
        for name in ["token", "checksum"] * 100
    ]
    docs_df = create_documents_df(spark, lines)
    is_checksum = F.col("before").startswith("checksum")
    labelled_df = find_candidates(docs_df.filter("doc_id < 150")).withColumn(
        "is_secret", is_checksum
    )
    findings_df = find_secrets(
        docs_df.filter("doc_id >= 150"), train_secret_model(labelled_df)
    )
    assert values(findings_df, "doc_id") == list(range(151, 200, 2))
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_model(
            labelled_df.withColumn("is_secret", F.lit(None).cast("boolean"))
        )


def test_locates_and_redacts_all_secrets_in_long_text(spark, model):
    rng = Random(2)
    tokens = [random_string(rng, HEXADECIMAL, 40) for _ in range(2000)]
    lines = [
        f'😀 {generate_text(rng, 50)} commit {t[::-1]}\ntoken = "{t}"' for t in tokens
    ]
    text = "\n".join(lines)
    expected_lines = (line[:-41] + '[REDACTED]"' for line in lines)
    docs_df = create_documents_df(spark, [text])
    starts = values(find_secrets(docs_df, model), "start")
    assert [text[start : start + 40] for start in starts] == tokens
    assert values(redact_secrets(docs_df, model), "text", "n_secrets") == [
        ("\n".join(expected_lines), 2000)
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    secret_row = {
        "doc_id": None,
        "text": f"secret: {random_string(Random(3), ALPHANUMERIC, 32)}",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "." * 100_000,
        "a." * 50_000,
        "=" * 100_000,
        'token = "[REDACTED]"',
    ]
    docs_df = create_documents_df(spark, [*clean_texts, secret_row, secret_row])
    conflicting_columns = ["path", "found", "features", "f", "n_secrets"]
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit(7)))
    assert values(find_secrets(docs_df, model), "doc_id", "start") == [(None, 8)]

    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "doc_id", "text", "n_secrets", "path") == [
        *[(None, "secret: [REDACTED]", 1, 7)] * 2,
        *((n, text, 0, 7) for n, text in enumerate(clean_texts)),
    ]
    assert not uses_python_udf(redacted_df) and "Exchange" not in physical_plan(
        redacted_df
    )
    assert find_secrets(docs_df.limit(0), model).isEmpty()


def test_finds_most_frequent_whole_words(spark):
    docs_df = create_documents_df(
        spark, ["zebra zebra élan, apple the the the", None, "beef7 beef7 beef7"]
    )
    assert secrets.find_frequent_words(docs_df, 2) == ["zebra", "apple"]


def test_candidate_context_includes_adjacent_candidates(spark):
    rng = Random(4)
    assignments = " ".join(
        f"é={random_string(rng, ALPHANUMERIC, 8)}" for _ in range(20)
    )
    texts = [
        assignments,
        f"😀 spring.datasource.password={random_string(rng, ALPHANUMERIC, 60)} {assignments}",
    ]
    candidates = find_candidates(create_documents_df(spark, texts)).collect()
    assert len(candidates) == 41
    for row in candidates:
        text = texts[row.doc_id]
        end = row.start + len(row.candidate)
        assert (row.before, row.after) == (text[: row.start][-48:], text[end:][:48])


def test_long_key_name_determines_classification_and_is_not_redacted(spark, model):
    rng = Random(5)
    is_secret_by_name = {
        "AWS_SECRET_ACCESS_KEY=": True,
        "spring.datasource.password=": True,
        "billing.gateway.refreshToken: ": True,
        "NIGHTLY_ARTIFACT_CHECKSUM=": False,
    }
    assignments = [
        (name, random_string(rng, ALPHANUMERIC, 40))
        for name in [*is_secret_by_name] * 10
    ]
    redacted_df = redact_secrets(
        create_documents_df(spark, [name + value for name, value in assignments]), model
    )
    assert [text for _, text in values(redacted_df, "doc_id", "text")] == [
        name + (secrets.REDACTED if is_secret_by_name[name] else value)
        for name, value in assignments
    ]


def test_starter_findings_label_long_key_names_as_non_secrets(spark):
    key_names_df = generate_starter_findings(spark).filter(
        F.col("candidate").rlike("AWS_SECRET|IMAGE_DIGEST")
    )
    assert set(values(key_names_df, "is_secret")) == {False}


def test_url_after_secret_is_not_treated_as_comment(spark, model):
    text = f'token = "{random_string(Random(8), HEXADECIMAL, 40)}" https://www.example.org/docs/start'
    assert values(
        find_secrets(create_documents_df(spark, [text]), model), "start", "length"
    ) == [(9, 40)]


def test_unquoted_value_with_special_characters_is_fully_redacted(spark, model):
    # Fake passwords, for testing only.
    passwords = [
        "Xk3@9fLq2Zr8",
        "@Xk39fLq2Zr8",
        *(f"Xk39fLq2{char}Zr8tail" for char in ",;&@<>"),
    ]
    templates = [
        "password={}",
        "spring.datasource.password={} next",
        "mysql://root:{}@host/db",
    ]
    texts = [
        template.format(password) for template in templates for password in passwords
    ]
    redacted_rows = values(
        redact_secrets(create_documents_df(spark, texts), model), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows] == [
        template.format(secrets.REDACTED) for template in templates for _ in passwords
    ]


def test_redaction_preserves_text_after_unquoted_value(spark, model):
    rng = Random(6)
    cases = [
        ("Server=localhost;Password={};Database=main", ""),
        ("host=localhost,db_password={}, and so on", ""),
        ("https://host/page?a=1&token={}&b=2", ""),
        ("DATABASE_URL=postgres://app:{}@db/main", ""),
        ("<code>token={}</code>", ""),
        ("env: AWS_SECRET_ACCESS_KEY={}", "/"),
        ("seen=yesterday,{}", "ghp_"),
    ]
    texts = [
        template.format(prefix + random_string(rng, ALPHANUMERIC, 36))
        for template, prefix in cases
    ]
    # Fake email address, for testing only.
    clean_texts = [
        "password=<your_password>",
        "contact: first.last@host.invalid",
        "home=/usr/local",
    ]
    redacted_rows = values(
        redact_secrets(create_documents_df(spark, texts + clean_texts), model),
        "doc_id",
        "text",
    )
    expected = [template.format(secrets.REDACTED) for template, _ in cases]
    assert [text for _, text in redacted_rows] == expected + clean_texts


def test_pem_block_with_headers_is_redacted_through_end_marker(spark, model):
    # Fake private key, for testing only.
    rng = Random(7)
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,{random_string(rng, HEXADECIMAL, 16)}\n"
    body = [random_string(rng, ALPHANUMERIC + "+/", 64) for _ in range(25)]
    block = "\n".join([begin, headers, *body, end])
    unterminated_block = f"{begin} {'a-b ' * 50_000}"
    redacted_df = redact_secrets(
        create_documents_df(spark, [f"{unterminated_block}{block}\nand\n{block}"]),
        model,
    )
    assert values(redacted_df, "n_secrets") == [2]
    assert values(redacted_df, "text") == [
        f"{unterminated_block}[REDACTED]\nand\n[REDACTED]"
    ]


def test_detects_secrets_resembling_identifiers_or_numbers(spark, model):
    rng = Random(9)
    keys = [f"AKIA{random_string(rng, string.ascii_uppercase, 16)}" for _ in range(20)]
    digits = [random_string(rng, string.digits, 16) for _ in range(20)]
    passwords = [f"password={d[:3]}e{d[3:9]}b{d[9:]}" for d in digits]
    findings_df = find_secrets(create_documents_df(spark, keys + passwords), model)
    assert values(findings_df, "doc_id") == list(range(40))


def test_sql_scores_match_random_forest_votes(spark, trained):
    model, forest, examples = trained
    vectors = [example.features for example in examples[:60]]
    trees = forest.trees
    features_df = spark.createDataFrame(
        [([vector.tolist() for vector in vectors],)], ["features"]
    )
    expected_scores = [
        sum(tree.predict(vector) for tree in trees) / len(trees) for vector in vectors
    ]
    assert features_df.select(model.scores("features")).first()[0] == pytest.approx(
        expected_scores
    )


def find_redaction_errors(spark, model, annotated_text: str) -> list[str]:
    """Return lines whose redacted spans differ from the secrets annotated with guillemets."""
    rng = Random(10)
    annotated_lines = [
        line.strip()
        .replace("HEX", random_string(rng, HEXADECIMAL, 32))
        .replace("MIXED", random_string(rng, ALPHANUMERIC, 28))
        for line in annotated_text.strip().splitlines()
    ]
    docs_df = create_documents_df(
        spark, [re.sub("[«»]", "", line) for line in annotated_lines]
    )
    redacted_rows = values(redact_secrets(docs_df, model), "doc_id", "text")
    return [
        annotated_lines[n]
        for n, text in redacted_rows
        if text != re.sub("«.*?»", "[REDACTED]", annotated_lines[n])
    ]


def test_uses_full_key_name_and_detects_short_or_distant_values(spark, model):
    annotated_text = f"""
        SECRET_KEY_BASE=«HEX»
        DB_PASSWORD_PROD=«Xk39fLq2Zr8t»
        password = "«correct horse battery staple 9!»"
        <password>«Xk39fLq2Zr8t»</password>
        mysql --password «Xk39fLq2Zr8t»
        cache_key = "HEX"
        public_key = "HEX"
        password=«Xk3f9Lq»
        password=«hunter2»
        https://host/page?{"a=b&" * 2000}token=«HEX»&x=1
    """
    assert find_redaction_errors(spark, model, annotated_text) == []


def test_recall_and_precision_on_formats_absent_from_starter_findings(spark, model):
    positives = """
        ENV STRIPE_WEBHOOK_SECRET=«MIXED»
        $config['smtp_pass'] = '«r4inb0w!x»';
        :api_token => "«MIXED»"
        dbPassword := "«Tr0ub4dor&3»"
        curl -H "X-Api-Key: «HEX»" https://host/v1
        redis://:«p4ssW0rd9»@cache:6379/0
        url = "amqp://guest:«Zq81kkLm2»@broker/vhost"
        connect(host, user="app", password="«s3cr3t99»")
        //registry.host/:_authToken=«MIXED»
        docker login --password=«Qm7!xTz2» registry
        <apiKey scope="all">«HEX»</apiKey>
        {'refresh_token':'«MIXED»','expires':3600}
        PGPASSWORD=«mango42» psql -h db
        wpa_passphrase="«purple monkey dishwasher 77»"
        Uid=sa;Pwd=«N0rthw1nd»;Encrypt=yes
        encryption.key.v2 = «HEX»
        --client-secret '«MIXED»'
        Proxy-Authorization: Basic «MIXED»
        ldap.bind.credentials: «Hq72!mmZp0»
        set TWILIO_AUTH_TOKEN_EU=«HEX»
    """
    negatives = """
        max_tokens=4096
        password_min_length: 12
        token = request.headers.get("Authorization")
        key = f"{prefix}:{user}"
        password: ${{ secrets.DB_PASSWORD }}
        primary_key=True
        author: Mary Shelley
        keywords = "maps, vehicles, batteries"
        The key: patience and a good plan
        "password": "Please choose a longer one"
        <token>{token}</token>
        ssh_key_fingerprint = "HEX"
        AWS_SECRET_ACCESS_KEY_FILE=/run/secrets/aws
        passenger_count: 143
        for key, value in settings.items():
        routingKey: "MIXED"
        self.password = password
        --token-ttl 86400
        tokenizer = "byte-level-50k"
        password = getpass()
    """
    assert (
        len(false_negatives := find_redaction_errors(spark, model, positives)) <= 2
    ), false_negatives
    assert (
        len(false_positives := find_redaction_errors(spark, model, negatives)) <= 2
    ), false_positives
    print(false_negatives, false_positives)
