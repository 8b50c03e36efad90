"""Generate a corrupted and skewed copy of the sample tables."""

import random

from loanlab.sources.tables import SCHEMAS
from tests.support import add_rows, read_source_rows

# Synthetic test values, deliberately malformed.
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "9",
        "99",
        "999",
        "9999",
        "000",
        "U",
        "N",
        "NN",
        "T",
        "R",
        "r",
        "01",
        "02",
        "16",
        "2",
        "0",
        "-0",
    ),
    *(
        "+3",
        " 4 ",
        "3.0",
        "2.99",
        "-1.5",
        "5.",
        ".5",
        "1e3",
        "7\n",
        "\t7",
        "７",
        "2147483647.9",
        "2147483648",
        "NaN",
    ),
    *(
        "200512",
        "20051",
        "12/2005",
        "12/01/2005",
        "12/02/2005",
        "00/2005",
        "é",
        "\U0001f3e0",
        "￮",
        'a"b',
        "a,b",
    ),
)
EDGE_CASE_VALUES = {
    str: EDGE_CASE_STRINGS,
    int: (None, 0, -7, 1, 2147483647, -2147483648),
    float: (
        None,
        0.0,
        -0.0,
        0.5,
        1.0,
        2.0,
        -3.5,
        float("nan"),
        float("inf"),
        float("-inf"),
    ),
}
NON_NULL_COLUMNS = {
    "training_loans": ("agency_name", "loan_seq_no", "serious_delinquency"),
    "model_scores": ("agency_name", "loan_seq_no", "model_name"),
}
# Rows that share a value in these ID columns must remain exact duplicates.
ID_COLUMNS = {"applicant_forms": "request_id", "lookup_requests": "lookup_id"}


def corrupt_line(row, rng):
    separator = "," if row["file_path"].endswith(".csv") else "|"
    choices = [
        text for text in EDGE_CASE_STRINGS if text is not None and "\n" not in text
    ] + ['""', '"x,""y"""', '"open']
    fields = [
        rng.choice(choices) if rng.random() < 0.03 else field
        for field in row["line"].split(separator)
    ]
    return row | {"line": separator.join(fields)}


def corrupt_cells(table_name, row, rng):
    corrupted_row = dict(row)
    for column, value in row.items():
        if (
            column != ID_COLUMNS.get(table_name)
            and type(value) in EDGE_CASE_VALUES
            and rng.random() < 0.04
        ):
            replacement = rng.choice(EDGE_CASE_VALUES[type(value)])
            if replacement is not None or column not in NON_NULL_COLUMNS.get(
                table_name, ()
            ):
                corrupted_row[column] = replacement
    return corrupted_row


def write_corrupted_copy(data_dir, output_dir):
    """Copy the tables, injecting edge-case values and adding skew by repeating one row to a third of the table."""
    rng = random.Random(1)
    for table_name in SCHEMAS:
        rows = read_source_rows(data_dir, table_name)
        if table_name == "file_lines":
            rows = [corrupt_line(row, rng) for row in rows]
        elif table_name != "state_codes":
            if table_name in ID_COLUMNS:
                rows = list({row[ID_COLUMNS[table_name]]: row for row in rows}.values())
            rows = [corrupt_cells(table_name, row, rng) for row in rows]
            rows += [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        add_rows(output_dir, **{table_name: rows[::2]})
        add_rows(output_dir, **{table_name: rows[1::2]})
    return str(output_dir)
