"""Scoring rules: instruments, their routes, score names and item lists.

Rules are plain data.  They become literal Spark expressions (``isin`` sets,
literal arrays) so that scorers never join against a rule table and the
rule size never depends on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

# Export datasets an instrument's task rows live in.
SHARED = "task_results"
ADAPTIVE = "adaptive_results"


def _numbered(prefix: str, lo: int, hi: int, suffix: str = "", width: int = 0) -> list[str]:
    return [f"{prefix}{str(i).zfill(width)}{suffix}" for i in range(lo, hi + 1)]


# Scored items of dccs: the 30 mixed trials.
DCCS_ITEMS = _numbered("MTBDCCS_MIXED_TRIAL_", 1, 30, "_c")
# Scored items of flanker: blocks A and B, trials 01..50, correctness steps.
FLANKER_ITEMS = _numbered("A", 1, 50, "c", 2) + _numbered("B", 1, 50, "c", 2)
# Scored items of memory-for-sequences: span 2 has 3 trials, span 3 has 6,
# spans 4..10 have 3 each.
MFS_ITEMS = (
    _numbered("MFS_2_", 1, 3)
    + _numbered("MFS_3_", 1, 6)
    + [f"MFS_{span}_{t}" for span in range(4, 11) for t in range(1, 4)]
)
# Scored items of number-match: tests 01..16, each with parts A..I.
NUMBER_MATCH_ITEMS = [f"NM_TEST_{t:02d}_{p}" for t in range(1, 17) for p in "ABCDEFGHI"]
# Scored items of fnameb: three sub-tests with 12 items each.
FNAMEB_ITEMS = [f"{sub}_MTB_{i:02d}_A" for sub in ("FSBT", "FNLT", "FNMT") for i in range(1, 13)]

# Calibration table of fnameb: raw item sum 0..36 -> (theta, sd).
FNAME_THETA = [
    -3.532, -3.306, -3.102, -2.916, -2.746, -2.59, -2.445, -2.31, -2.183, -2.061,
    -1.944, -1.83, -1.717, -1.603, -1.487, -1.368, -1.245, -1.117, -0.985, -0.848,
    -0.707, -0.561, -0.411, -0.256, -0.098, 0.066, 0.234, 0.407, 0.587, 0.774,
    0.97, 1.176, 1.395, 1.63, 1.886, 2.168, 2.485,
]
FNAME_SD = [
    0.583, 0.565, 0.55, 0.54, 0.532, 0.527, 0.523, 0.52, 0.518, 0.516,
    0.513, 0.51, 0.506, 0.502, 0.496, 0.489, 0.482, 0.475, 0.469, 0.463,
    0.458, 0.454, 0.451, 0.449, 0.449, 0.45, 0.453, 0.457, 0.462, 0.47,
    0.479, 0.491, 0.505, 0.523, 0.546, 0.573, 0.608,
]

# Precomputed score columns of the task tables (without the ``scores_`` prefix).
SCORE_FIELDS = [
    "adjacentPairs1", "adjacentPairs2", "exactMatch1", "exactMatch2",
    "startTheta", "startSE", "finalTheta", "finalSE", "itemCount", "rawScore",
]
ADAPTIVE_SUMMARY_FIELDS = ["startTheta", "startSE", "finalTheta", "finalSE", "itemCount"]


@dataclass(frozen=True)
class Instrument:
    assessmentid: str
    dataset: str
    method: str
    score_ids: tuple[str, ...]
    items: tuple[str, ...] = ()


INSTRUMENTS: tuple[Instrument, ...] = (
    Instrument("dccs", SHARED, "timed", ("dccs_time", "dccs_score", "dccs_accuracy"), tuple(DCCS_ITEMS)),
    Instrument("flanker", SHARED, "timed", ("flkr_time", "flkr_score", "flkr_accuracy"), tuple(FLANKER_ITEMS)),
    Instrument("memory-for-sequences", SHARED, "item_sum", ("mfs_sum",), tuple(MFS_ITEMS)),
    Instrument("number-match", SHARED, "item_sum", ("numberMatch_raw",), tuple(NUMBER_MATCH_ITEMS)),
    Instrument("fnameb", SHARED, "calibrated", ("fname_theta", "fname_sd"), tuple(FNAMEB_ITEMS)),
    Instrument("psm", SHARED, "paired", ("psm.adj.sum", "psm.exact.sum")),
    Instrument("vocabulary", SHARED, "final_theta", ("vocab_theta", "vocab_se")),
    Instrument("spelling", SHARED, "final_theta", ("spell_theta", "spell_se")),
    Instrument("3DRotationV1", ADAPTIVE, "adaptive_summary",
               tuple("3drotation_" + f for f in ADAPTIVE_SUMMARY_FIELDS)),
    Instrument("ProgressiveMatricesV1", ADAPTIVE, "adaptive_summary",
               tuple("progressivematrices_" + f for f in ADAPTIVE_SUMMARY_FIELDS)),
    Instrument("LetterNumberSeriesV1", ADAPTIVE, "raw", ("letternumberseries_raw",)),
    Instrument("VerbalReasoningV1", ADAPTIVE, "raw", ("verbalreasoning_raw",)),
)

BY_ID = {i.assessmentid: i for i in INSTRUMENTS}

# The name-learning instrument has a task route but is never scored.
UNSCORED_ROUTED = ("fnamea",)
SHARED_INSTRUMENTS = tuple(i.assessmentid for i in INSTRUMENTS if i.dataset == SHARED) + UNSCORED_ROUTED
ADAPTIVE_INSTRUMENTS = tuple(i.assessmentid for i in INSTRUMENTS if i.dataset == ADAPTIVE)
ROUTED_INSTRUMENTS = SHARED_INSTRUMENTS + ADAPTIVE_INSTRUMENTS
SCORED_INSTRUMENTS = tuple(i.assessmentid for i in INSTRUMENTS)
TIMED_INSTRUMENTS = tuple(i.assessmentid for i in INSTRUMENTS if i.method == "timed")
ITEM_LIST_INSTRUMENTS = tuple(i.assessmentid for i in INSTRUMENTS if i.items)
ALL_SCORE_IDS = tuple(s for i in INSTRUMENTS for s in i.score_ids)


def instruments_with(method: str) -> tuple[Instrument, ...]:
    return tuple(i for i in INSTRUMENTS if i.method == method)


def scored_items(assessmentid: str) -> tuple[str, ...]:
    return BY_ID[assessmentid].items
