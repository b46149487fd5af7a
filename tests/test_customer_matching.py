"""Tests for customer entity resolution. All names, addresses and numbers are fictitious."""

import itertools
import random

from sluiceway.plans.billing.queries import customer_identity_matching
from tests import awkward_data

_COLUMNS = ("account_id", "customer_name", "address", "contact_number")


def _run_matching(spark, data_dir, records):
    raw_rows = [dict(zip(_COLUMNS, record, strict=True)) for record in records]
    matched_df = customer_identity_matching(
        spark, awkward_data.write(data_dir, {"billing_raw": raw_rows})
    )
    return {row.account_id: row[1:] for row in matched_df.collect()}


def test_match_requires_two_matching_attributes(spark, tmp_path):
    records = [
        ("1", "Ada Vellacott", "1 Mill Road, #01-02", None),
        ("1", "Ada Vellacott", "9 Weir Lane", "0123 4567"),
        ("2", "VELLACOT, Adá", "1 MILL RD 1-2", None),
        ("3", "Ada Vellacott", "5 Dam Street", "+999 0123-4576"),
        ("namesake", "Ada Vellacott", "7 Far Drive", "0765 4321"),
        ("next tenant", "Orrin Quill", "9 Weir Lane", None),
        ("0042", "Bex Tarn", None, None),
        ("42 ", "Bex Tarn", None, None),
        ("filler 1", "N/A", "unknown", "00000000"),
        ("filler 2", "N/A", "unknown", "00000000"),
        (None, "Ada Vellacott", "9 Weir Lane", None),
        (" ", "Ada Vellacott", "9 Weir Lane", None),
    ]
    unmatched = ("namesake", "next tenant", "filler 1", "filler 2")
    assert _run_matching(spark, tmp_path, records * 2) == {
        "1": ("1", 3, "name_and_address,name_and_contact"),
        "2": ("1", 3, "name_and_address"),
        "3": ("1", 3, "name_and_contact"),
        "0042": ("0042", 2, "name_and_account_number"),
        "42 ": ("0042", 2, "name_and_account_number"),
        **{account: (account, 1, None) for account in unmatched},
    }


def test_placeholder_account_does_not_merge_distinct_customers(spark, tmp_path):
    ada = ("Ada Vellacott", "1 Mill Road", None)
    orrin = ("Orrin Quill", "9 Weir Lane", None)
    placeholder_rows = [
        ("0", *details) for details in (ada, orrin, orrin, *[(None,) * 3] * 3)
    ]
    assert _run_matching(
        spark, tmp_path, [("1", *ada), ("2", *orrin), *placeholder_rows]
    ) == {
        "0": ("0", 2, "name_and_address"),
        "1": ("1", 1, None),
        "2": ("0", 2, "name_and_address"),
    }


def test_names_of_any_length_match_with_up_to_one_typo(spark, tmp_path):
    long_name = "".join(random.Random(1).choices("abcdefgh", k=100))
    records = [
        ("long 1", long_name, "1 Mill Road", None),
        ("long 2", f"{long_name[:90]}x{long_name[91:]}", "1 Mill Road", None),
        ("short 1", "Anna", "2 Mill Road", "0123 4567"),
        ("short 2", "Ana", "2 Mill Road", "0123 4567"),
        ("neighbour", "Anja", "2 Mill Road", None),
    ]
    assert _run_matching(spark, tmp_path, records) == {
        **dict.fromkeys(["long 1", "long 2"], ("long 1", 2, "name_and_address")),
        **dict.fromkeys(["short 1", "short 2"], ("short 1", 2, "address_and_contact")),
        "neighbour": ("neighbour", 1, None),
    }


def test_blocking_keys_find_same_matches_as_brute_force(spark, tmp_path):
    rng = random.Random(5)
    records = [
        (
            f"A{n:03}",
            "".join(rng.choices("abc", k=7)),
            f"{rng.randrange(3)} Mill Road",
            None,
        )
        for n in range(150)
    ]

    def get_deletion_variants(name):
        return {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}

    clusters = {account: {account} for account, *_ in records}
    for left, right in itertools.combinations(records, 2):
        if left[2] == right[2] and get_deletion_variants(
            left[1]
        ) & get_deletion_variants(right[1]):
            merged = clusters[left[0]] | clusters[right[0]]
            clusters |= dict.fromkeys(merged, merged)

    actual = {
        account: row[:2]
        for account, row in _run_matching(spark, tmp_path, records).items()
    }
    assert actual == {
        account: (min(group), len(group)) for account, group in clusters.items()
    }
    assert 1 < len(set(actual.values())) < len(records)


def test_empty_input_returns_no_customers(spark, empty_dir):
    assert customer_identity_matching(spark, empty_dir).isEmpty()
