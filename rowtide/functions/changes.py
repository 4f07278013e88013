"""Change-feed vocabulary: metadata column names, change types and the rule
that decides which event of a key wins.

Every consumer of the feed agrees on one ordering of events for a key:

1. the highest commit version wins;
2. at an equal version a non-delete beats a delete (a replace inside one
   commit is a delete followed by an insert);
3. remaining ties go to the greatest value of the tie-break columns, taken in
   order, with NULL lowest.

Spark compares structs field by field with NULL lowest, so the whole rule is a
single ``struct`` and the winner is its ``max``.  That keeps the winner an
ordinary aggregate, which Spark pre-aggregates on the map side before the
shuffle: a key holding a third of the feed still reaches the reducer as one
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metadata columns of a change feed row.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# The change types a feed may carry.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"
KNOWN_CHANGE_TYPES = (INSERT, UPDATE_PREIMAGE, UPDATE_POSTIMAGE, DELETE)

# Types that set a key's value (or remove it) when applied to a target.
APPLIED_CHANGE_TYPES = (INSERT, UPDATE_POSTIMAGE, DELETE)

# Sort position of change types inside one commit, used for history listings.
CHANGE_TYPE_ORDER = {INSERT: 0, UPDATE_PREIMAGE: 1, UPDATE_POSTIMAGE: 2, DELETE: 3}


def is_applicable(keys: Sequence[str], change: str = CHANGE_TYPE) -> Column:
    """Rows a target applies: non-NULL key and an insert, post-image or delete.

    NULL keys and unknown change types are quarantined, pre-images are only
    ledger history.
    """
    cond = F.col(change).isin(*APPLIED_CHANGE_TYPES)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def change_type_rank(change: str = CHANGE_TYPE) -> Column:
    """Position of a change type inside one commit (insert first, delete last)."""
    expr = F.lit(len(CHANGE_TYPE_ORDER))
    for name, pos in reversed(list(CHANGE_TYPE_ORDER.items())):
        expr = F.when(F.col(change) == name, F.lit(pos)).otherwise(expr)
    return expr


def winner_struct(
    sequence_by: str,
    tie_break: Sequence[str],
    carry: Sequence[str] = (),
    delete_when: Column | None = None,
) -> Column:
    """The struct whose ``max`` is the winning event of a key.

    Fields in priority order: sequence, a live flag (non-delete beats delete),
    then the tie-break columns; ``carry`` columns ride along so the winner's
    whole row can be read back from the struct.
    """
    if delete_when is None:
        delete_when = F.col(CHANGE_TYPE) == DELETE
    live = F.coalesce(~delete_when, F.lit(True))
    fields = [F.col(sequence_by).alias(sequence_by), live.alias("_live")]
    fields += [F.col(c).alias(c) for c in tie_break]
    fields += [F.col(c).alias(c) for c in carry if c not in tie_break and c != sequence_by]
    return F.struct(*fields)
