"""Entity resolution: link a customer's accounts despite variations in their personal details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from sluiceway.functions.identity import (
    comparable_address,
    comparable_name,
    comparable_phone,
    hash_deletion_variants,
)
from sluiceway.functions.normalize import has_text
from sluiceway.operators.components import label_components
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.keyed import latest_per_key
from sluiceway.operators.totals import summarize, with_group_totals
from sluiceway.plans.billing.tables import PERSONAL_COLUMNS
from sluiceway.session import checkpoint

_HOUSEHOLD_RULE = "address_and_contact"

# Below this name length, a one-character difference is as likely to be another person as a typo.
_SHORT_NAME_LENGTH = 7

# Each rule is (match type, exact-match blocking expression, fuzzy-match column).
_MATCH_RULES = (
    ("name_and_address", "address", "name"),
    ("name_and_contact", "phone", "name"),
    ("name_and_contact", "name", "phone"),
    ("name_and_account_number", "account_number", "name"),
    (_HOUSEHOLD_RULE, "address || '|' || phone", "name"),
)


def match_customers(raw_df: DataFrame) -> DataFrame:
    """Assign each account a `customer_id`, defined as the customer's minimum account ID.

    A holder is an (account, name) pair, along with all its addresses and contact numbers.
    No single attribute is enough for a match: unrelated people share names, tenants change and
    phone numbers are reassigned. Two holders are the same person if they match on

    - address, and name with at most one typo;
    - name and contact number, with at most one typo in either;
    - account ID ignoring spaces and leading zeros, and name with at most one typo; or
    - address, contact number, and either one name token or the full name with at most one typo.

    Short names that differ by one character, such as Li Wei and Li Mei, often belong to different
    people. Fuzzy matches on names under seven characters therefore require both address and
    contact number to match, as in the last rule.

    Matches are transitive, and each account is assigned to its most frequent holder. This prevents
    a bulk or placeholder account with many names from merging them into one customer.

    `matched_on` lists the match types that link an account to others, and is null for unmatched
    accounts. The output contains no PII.
    """
    profiles_df = checkpoint(_build_holder_profiles(raw_df))
    edges_df = checkpoint(_build_match_edges(_build_match_keys(profiles_df)))
    components_df = label_components(
        edges_df.selectExpr("holder AS node", "other")
    ).toDF("holder", "person")

    holders_df = summarize(
        profiles_df, ["account_id", "holder"], named_rows=F.sum("named_rows")
    )
    primary_holders_df = latest_per_key(
        holders_df, ["account_id"], ["named_rows"]
    ).join(components_df, "holder", "left")
    accounts_df = with_group_totals(
        checkpoint(
            primary_holders_df.select(
                "account_id", coalesce("person", "holder").alias("person")
            )
        ),
        ["person"],
        customer_id=F.min("account_id"),
        customer_accounts=count("*"),
    )
    match_types_df = summarize(
        edges_df, ["account"], kinds=array_sort(collect_set("kind"))
    )
    matched_on = when(col("customer_accounts") > 1, array_join("kinds", ","))
    return accounts_df.join(
        match_types_df, _numeric_account_id() == col("account"), "left"
    ).select(
        "account_id", "customer_id", "customer_accounts", matched_on.alias("matched_on")
    )


def _build_holder_profiles(raw_df: DataFrame) -> DataFrame:
    """Normalize each holder's attributes, deduplicating monthly rows before string processing."""
    valid_df = raw_df.where(has_text(col("account_id")))
    deduplicated_df = summarize(
        valid_df, ["account_id", *PERSONAL_COLUMNS], rows=count("*")
    )
    profiles_df = deduplicated_df.select(
        "account_id",
        regexp_replace(trim("account_id"), r"\A0+", "").alias("account_number"),
        comparable_name(col("customer_name")).alias("name"),
        comparable_address(col("address")).alias("address"),
        comparable_phone(col("contact_number")).alias("phone"),
        "rows",
    )
    return profiles_df.withColumns(
        {
            "holder": xxhash64("account_id", "name"),
            "named_rows": when(isnotnull("name"), col("rows")),
        }
    )


def _build_match_keys(profiles_df: DataFrame) -> DataFrame:
    """Generate keys shared by matching holders to avoid pairwise comparisons.

    Holders are blocked on the exact-match attribute. Single-holder blocks produce no keys, and
    fuzzy variants are only generated in blocks where the fuzzy-match attribute varies.
    """
    rule_structs = [
        struct(
            lit(match_type).alias("kind"),
            expr(block_expr).alias("equal"),
            col(fuzzy_column).alias("like"),
        )
        for match_type, block_expr, fuzzy_column in _MATCH_RULES
    ]
    attributes_df = profiles_df.select(
        "holder", _numeric_account_id().alias("account"), inline(array(*rule_structs))
    )
    attributes_df = (
        attributes_df.dropna()
        .withColumn("block", xxhash64("kind", "equal"))
        .drop("equal")
    )

    fuzzy_value = col("like")
    blocks_df = summarize(
        attributes_df,
        ["block"],
        is_shared=_has_multiple_values("holder"),
        is_varied=_has_multiple_values(xxhash64(fuzzy_value)),
    )
    candidates_df = checkpoint(
        join_null_safe(
            attributes_df, blocks_df.where("is_shared"), ["block"]
        ).distinct()
    )
    exact_hash = array(xxhash64(fuzzy_value))
    token_hashes = transform(split(fuzzy_value, " "), _hash_text)
    variant_hashes = (
        when(~col("is_varied"), exact_hash)
        .when(
            col("kind") == _HOUSEHOLD_RULE,
            concat(token_hashes, hash_deletion_variants(fuzzy_value)),
        )
        .when(length(fuzzy_value) < _SHORT_NAME_LENGTH, exact_hash)
        .otherwise(hash_deletion_variants(fuzzy_value))
    )
    variants_df = candidates_df.withColumn("like", explode(variant_hashes))
    return variants_df.select(
        "holder", "account", "kind", xxhash64("block", fuzzy_value).alias("key")
    )


def _build_match_edges(keys_df: DataFrame) -> DataFrame:
    """Link holders sharing a key to its minimum holder; set `kind` if the key spans accounts."""
    key_stats_df = summarize(
        keys_df,
        ["key"],
        other=F.min("holder"),
        is_shared=_has_multiple_values("holder"),
        spans=_has_multiple_values("account"),
    )
    matched_df = join_null_safe(keys_df, key_stats_df.where("is_shared"), ["key"])
    match_type = when(col("spans"), col("kind"))
    return matched_df.select(
        "holder", "other", "account", match_type.alias("kind")
    ).distinct()


def _numeric_account_id() -> Column:
    """Hash the account ID to a number so Spark can aggregate it without sorting."""
    return xxhash64("account_id")


def _hash_text(text: Column) -> Column:
    return xxhash64(text)


def _has_multiple_values(column: Column | str) -> Column:
    return F.min(column) < F.max(column)
