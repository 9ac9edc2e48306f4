"""Charge deduplication: a charge key must be unique unless it contains a null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null
from spendlake.operators.groups import first_per_key
from spendlake.operators.sieve import sifted
from spendlake.operators.sizes import fits_one_task
from spendlake.schemas import CHARGE_KEY


def find_candidate_duplicates(facts: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the stored facts that could share a key with one of `charges`.

    usage_start_date is part of the key, so filtering on the batch's minimum lets the scan skip all
    older row groups. Prefiltering on the batch's key hashes then removes nearly all remaining
    non-matches, so a single old charge does not cause every later key to be shuffled.
    """
    keyed_charges = charges.filter(all_not_null(CHARGE_KEY))
    min_start_date = keyed_charges.agg(F.min("usage_start_date")).scalar()
    candidates = facts.filter(
        all_not_null(CHARGE_KEY) & (F.col("usage_start_date") >= min_start_date)
    )
    return (
        candidates
        if fits_one_task(facts)
        else sifted(candidates, keyed_charges, F.xxhash64(*CHARGE_KEY))
    )


def deduplicate_new_charges(charges: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Deduplicate charges with assigned cost_ids, within the batch and against `stored_facts`.

    A charge with a null in its key never conflicts and needs no shuffle. Any other is kept if its
    key is not stored and it has the lowest cost_id of all charges with that key.
    """
    keys = list(CHARGE_KEY)
    has_complete_key = all_not_null(CHARGE_KEY)
    deduplicated = first_per_key(charges.filter(has_complete_key), keys, ["cost_id"])
    new_charges = deduplicated.join(
        stored_facts.select(keys).distinct(), keys, "left_anti"
    )
    return charges.filter(~has_complete_key).unionByName(new_charges)
