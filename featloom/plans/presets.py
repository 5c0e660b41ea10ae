"""Column choices of the risk-scoring jobs, per log.

Operators take their columns as arguments; these are the lists the jobs use.
"""

from __future__ import annotations

from featloom.sources.tables import OPERATION, TRANSACTION

# Attributes whose values link accounts, for value popularity.
POPULARITY_ATTRS = {
    OPERATION: ["version", "device1", "device2", "device_code1", "device_code2", "device_code3",
                "mac1", "ip1", "wifi", "ip1_sub", "ip2", "ip2_sub"],
    TRANSACTION: ["acc_id1", "acc_id2", "acc_id3", "device_code1", "device_code2", "device_code3",
                  "device1", "device2", "mac1", "ip1", "ip1_sub"],
}

# Attributes summarised by the popularity of the values on an account's rows.
POPULARITY_STATS_ATTRS = {
    OPERATION: ["version", "device1", "device2", "device_code1", "device_code2", "device_code3",
                "mac1", "ip1", "wifi", "ip1_sub"],
    TRANSACTION: POPULARITY_ATTRS[TRANSACTION],
}

# Graph attributes: value degrees, fan-out and pair sharing.
GRAPH_ATTRS = {
    OPERATION: ["device1", "device2", "device_code1", "device_code2", "device_code3", "mac1",
                "mac2", "ip1", "wifi", "geo_code", "ip1_sub"],
    TRANSACTION: ["device1", "device2", "device_code1", "device_code2", "device_code3", "mac1",
                  "ip1", "geo_code", "ip1_sub", "merchant", "acc_id1", "acc_id2", "acc_id3"],
}

# In the transaction log, payee-side attributes pair only among themselves.
PAYEE_ATTRS = {"merchant", "acc_id1", "acc_id2", "acc_id3"}


def graph_pairs(log: str) -> list[tuple[str, str]]:
    """Ordered attribute pairs of a log's graph attributes.

    Excluded: a pair of two device codes, the pair (ip1, ip1_sub) whose second
    attribute is derived from the first, and, in the transaction log, pairs
    that mix payee-side and device-side attributes.
    """
    attrs = GRAPH_ATTRS[log]
    pairs = []
    for a in attrs:
        for b in attrs:
            if a == b:
                continue
            if a.startswith("device_code") and b.startswith("device_code"):
                continue
            if (a, b) == ("ip1", "ip1_sub"):
                continue
            if log == TRANSACTION and ((a in PAYEE_ATTRS) != (b in PAYEE_ATTRS)):
                continue
            pairs.append((a, b))
    return pairs


# Device attributes for the shared-device counts.
SHARED_DEVICE_ATTRS = {
    OPERATION: ["ip1", "mac1", "wifi", "device1", "ip1_sub"],
    TRANSACTION: ["ip1", "mac1", "device1", "ip1_sub"],
}

# Columns through which rows are neighbours, and the numeric columns summarised there.
NEIGHBOUR_VIAS = {
    OPERATION: ["ip1", "mac1", "mac2", "geo_code"],
    TRANSACTION: ["merchant", "ip1", "mac1", "geo_code"],
}
NEIGHBOUR_STAT_VIAS = {
    OPERATION: ["ip1", "mac1", "mac2"],
    TRANSACTION: ["merchant", "ip1", "mac1"],
}
NEIGHBOUR_STAT_COLUMNS = {
    OPERATION: ["day"],
    TRANSACTION: ["day", "trans_amt", "bal"],
}
NEIGHBOUR_EXCLUDED = {
    OPERATION: {"day", "split"},
    TRANSACTION: {"day", "split", "trans_amt", "bal"},
}

# Numeric columns profiled per account.
NUMERIC_COLUMNS = {
    OPERATION: ["day", "hour"],
    TRANSACTION: ["day", "hour", "trans_amt", "bal"],
}

# Categorical columns whose per-value row counts ("cells") are summarised.
CELL_ATTRS = {
    OPERATION: ["success", "hour", "os", "hour_bin", "mac1_flag", "mac2_flag", "device_code3_flag"],
    TRANSACTION: ["channel", "hour", "hour_bin", "amt_src1", "trans_type1", "trans_type2",
                  "market_type", "mac1_flag", "bal_flag"],
}

# Payment cross-tab columns.
CROSSTAB_ATTRS = ["channel", "trans_type2", "market_type"]

# Most frequent values: (log, attribute, k).
TOP_VALUE_PRESETS = [
    (OPERATION, "mode", 30), (OPERATION, "device1", 20), (OPERATION, "device2", 35),
    (OPERATION, "brand", 25),
    (TRANSACTION, "trans_amt", 25), (TRANSACTION, "merchant", 10), (TRANSACTION, "device1", 20),
    (TRANSACTION, "device2", 35), (TRANSACTION, "brand", 25), (TRANSACTION, "amt_src2", 25),
]

# Values shared by train and test rows: (log, attribute, k).
SHARED_TOP_PRESETS = [
    (OPERATION, "version", 15), (OPERATION, "wifi", 10), (OPERATION, "ip1_sub", 20),
    (TRANSACTION, "merchant", 25), (TRANSACTION, "bal", 10), (TRANSACTION, "ip1_sub", 15),
]

# Numeric attributes among the presets; they rank and print as numbers.
NUMERIC_ATTRS = {"trans_amt", "bal"}

OTHER_BUCKET = "THE_OTHER"
