"""Edge-case data for small test tables. All patients, values and malformed texts are synthetic."""

import datetime
import random

import numpy as np

PATIENT_IDS = [-7, 0, 1, 2, 3, *range(9, 60), 2**40]

EVENT_CODES = [
    *(f"{prefix}{n}" for prefix in ("DIAG", "LAB", "DRUG") for n in range(7)),
    " DIAG1",
    "lab1",
    "PROC1",
    "LAB～",
    "LAB\U0001f9ea",
    'LAB"x,y',
    "A\nB",
    "\r",
    " ",
    "",
    None,
]
DESCRIPTIONS = [
    "plain",
    " padded ",
    "a, b",
    "a,2010-01-02,3.5",
    '"open',
    "two\r\nlines",
    "é",
    "",
    None,
]
CODES = [
    "250.00",
    "250.02",
    " 250.4 ",
    "250.40",
    "25000",
    "250.01",
    "V77.1",
    "v77.1",
    "038.4",
    "E849.7",
    "e849.7",
    "401.9",
    "401.1",
    "427.31",
    "585",
    "530.81",
    "V1",
    "",
    None,
]
LAB_TEST_NAMES = [
    "Glucose",
    " GLUCOSE ",
    "Fasting Glucose",
    "Glucose, Serum",
    "Urine Glucose",
    "HbA1c",
    "Sodium",
    "CRÉATININE",
    'Say "ah"',
    "back\\slash",
    "Shared",
    "",
    None,
]
LAB_RESULTS = [
    "110",
    "110.5",
    "90",
    "6",
    "5.9",
    "0",
    "-0.5",
    "1,020.5",
    " 7 ",
    "1e2",
    "+.5",
    "5.",
    "1e999",
    "NaN",
    "Infinity",
    "<0.1",
    "12 mg",
    "7d",
    "0x1p3",
    "8\n",
    "a\r\nb",
    " ",
    "",
    None,
]
DRUGS = [
    "Metformin",
    "METFORMIN ",
    "Glucatrol",
    "Lantus",
    "insulin,ultralente",
    "Aspirin",
    "metformin xr",
    "ÉPOÉTINE I",
    "Shared",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2015-02-30T10:00:00Z",
    "2015-01-01T10:00:00",
    "2015-01-01T24:00:00Z",
    "01/02/2015",
    "2015-01-01T10:00:00Z\n",
    " 2015-01-01T10:00:00Z",
    "2015-01-01T10:00:00+5",
    "",
    None,
]
EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "1",
    " 0\t3:1e0  007:-.5\r\n",
    "2 1:1",
    "1.0 1:1",
    "1 3:1 3:1",
    "1 4:1 2:1",
    "1 1:nan",
    "1 1:1e999",
    "0 1:",
    "1:0.5",
    "1 -1:1",
    "1 2147483648:1",
    "0 2147483647:1",
    "1 1:+.5 2:5. 3:1e-999",
    "1 1:1\v2:1",
    "1 ١:1",
    f"1 {'9' * 400}:1",
    "1 1:1:1",
]
