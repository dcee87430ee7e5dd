"""All addresses, numbers and card details in these tests are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankmart.llm.identifiers import mentions_in
from bankmart.llm.pii import BootstrapSettings, find_personal_data, redact
from tests.llm.brute_force import find_reference_spans
from tests.llm.samples import documents, random_text, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_tuples

NUMBERS = ["1.2.3", "256", "007", "4111 1111", "11111111", "+1 555 0100"]
FRAGMENTS = [*"a@._-+ ()é0٣", "a@b.c", *NUMBERS]


def collect_discovered_pii(spark, texts, **options) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if not span.by_format
    }


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_format_detection_matches_reference_patterns(text):
    assert [
        mention[:3] for mention in mentions_in(text) if mention.kind
    ] == find_reference_spans(text)


def test_each_bootstrap_pass_discovers_new_identifiers(spark):
    rng = random.Random(1)
    local_numbers = [f"030 555 01{n:02}" for n in range(6)]
    snippets = [
        *[f"Ring me: +49 30 555 01{n:02}," for n in range(20, 30)],
        *[f"ring me {number}," for number in local_numbers],
        # This pattern's only support comes from numbers discovered by the first pattern.
        *[f"hotline {number}." for number in [*local_numbers, "555/0199"]],
        "elsewhere 555/0199",
        # A low-precision pattern: this word precedes some seeds, but mostly other tokens.
        *[f"the user{n}@example.org" for n in range(5)],
        *["the weather"] * 20,
        "the 2024-01-01",
        *[f"invoice 99887{n}" for n in range(5)],
    ]
    texts = [
        f"{random_text(rng, 20)} {snippet} {random_text(rng, 20)}"
        for snippet in snippets
    ]
    first_pass_pii = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_pii(spark, texts, settings=BootstrapSettings(passes=1))
        == first_pass_pii
    )
    assert collect_discovered_pii(spark, texts) == first_pass_pii | {
        ("phone", "555/0199")
    }


def test_custom_seeds_bootstrap_new_pii_kind_and_duplicates_add_no_support(spark):
    texts = [f"passport X{n}234567" for n in range(5)]
    texts += ["write to a@example.org"] * 30 + ["write to 12-34-56"]
    passports = [("passport", f"X{n}234567") for n in range(5)]
    seeds_df = make_dataframe(spark, "kind string, value string", passports[:4])
    assert collect_discovered_pii(spark, texts, known=seeds_df) == set(passports)


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    rows = [
        (None, "🙂 a@example.org, 192.0.2.1!"),
        (1, None),
        (2, ""),
        (3, "+4222222222222 is both"),
        (3, "+4222222222222 is both"),
        (4, "a" * 200_000 + " " + "1" * 200_000 + " @ b@example.org"),
    ]
    docs = make_dataframe(spark, "doc_id long, text string", rows)
    pii_df = find_personal_data(
        with_conflicting_columns(docs, "spans", "row", "mentions")
    )
    assert [
        (doc_id, [span[:3] for span in spans])
        for doc_id, spans in collect_sorted_tuples(pii_df)
    ] == [
        (None, [(2, 15, "email"), (17, 26, "ip")]),
        (1, []),
        (2, []),
        (3, [(0, 14, "phone"), (1, 14, "card")]),
        (3, [(0, 14, "phone"), (1, 14, "card")]),
        (4, [(400_004, 400_017, "email")]),
    ]
    joined_df = docs.join(pii_df, docs.doc_id.eqNullSafe(pii_df.doc_id)).filter(
        "length(text) < 99"
    )
    assert collect_sorted_tuples(
        joined_df.select(redact(F.col("text"), F.col("spans"))).distinct()
    ) == [
        ("",),
        ("[PHONE] is both",),
        ("🙂 [EMAIL], [IP]!",),
    ]
    assert find_personal_data(documents(spark, [])).isEmpty()
