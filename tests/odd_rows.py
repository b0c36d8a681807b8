"""Synthetic edge-case rows that tests add to a data directory. Some are deliberately malformed."""

import json
from datetime import timedelta

from tests.support import parse_timestamp

TEXTS = [
    None,
    "",
    " ",
    "!!!",
    "! !",
    "the of and",
    " Can't - OK! ",
    "Pésimo AÑO",
    "Pésimo año",
    " good   ",
    "tab\tand\x0bvertical\x0c\r\nbreaks  ",
    "İstan\0bul K ſ ß ǅ",
    'say "hi", back\\slash',
    "@Brand_1 #brand_1 @brand_1 a@b ##x @",
    "very very very bad bad",
    "lovely speedy delivery " * 2000,
]
HAND_LABELS = ["positivo", "NEGATIVO", "Neutral", " neutral", "", None, "mixto"]
TIMES = [
    "2026-03-31T23:59:59.999999",
    "2026-04-01T00:00:00",
    "2026-04-07T23:59:59.999999",
    "2026-04-08T01:00:00+02:00",
    "2026-03-08T02:30:00",
    "2026-05-03T19:00:00.5-05:00",
    "2026-05-03T10:00:00Z",
    "2026-02-30T10:00:00",
    "now",
    "",
    None,
]
STORED_TIMES = [
    parse_timestamp("2026-02-28T23:59:59.999999"),
    parse_timestamp("2026-03-01"),
    parse_timestamp("2026-03-08T02:30:00.000010"),
    parse_timestamp("2026-04-30T23:59:59.999999"),
    parse_timestamp("2026-05-01"),
    parse_timestamp("2026-01-01"),
    None,
]
PROBABILITIES = [
    {"positivo": 0.5, "negativo": 0.5, "neutral": 0.0},
    {"neutral": 0.0, "negativo": 0.5, "positivo": 0.5},
    {"positivo": 0.7, "negativo": None, "neutral": 0.3},
    {"positivo": 0.2, "negativo": 0.2, "neutral": 0.2, "mixto": 0.4},
    {},
    None,
]
FIRST_ID = 9 * 10**12


def _get_cyclic_value(values, index):
    return values[index % len(values)]


def _bronze():
    ids = [-7, -5, *range(FIRST_ID, FIRST_ID + 4 * len(TEXTS))]
    return [
        (
            comment_id,
            _get_cyclic_value(TEXTS, n),
            _get_cyclic_value(HAND_LABELS, n),
            _get_cyclic_value(TIMES, n),
        )
        for n, comment_id in enumerate(ids)
    ]


def _build_prediction_rows():
    classes = [
        "negativo",
        "positivo",
        "neutral",
        "negativo",
        "NEGATIVO",
        "",
        None,
        "unknown",
        "neutral",
    ]
    confidences = [0.5, 1.0, 0.0, 0.3, 73.0, -0.1, None]
    versions = ["v0.8.0", "v0.9.0", "v9.9.9", "", None]
    base_rows = [
        (
            comment_id,
            text,
            text,
            _get_cyclic_value(classes, n),
            _get_cyclic_value(confidences, n),
            _get_cyclic_value(PROBABILITIES, n),
        )
        + (_get_cyclic_value(STORED_TIMES, n), _get_cyclic_value(versions, n))
        for n, (comment_id, text, _, _) in enumerate(_bronze())
    ]
    duplicates = [
        (0, "same", "same", "neutral", 0.5, probabilities, None, None)
        for probabilities in PROBABILITIES * 2
    ]
    return [
        (f"f{n:023x}", *fields)
        for n, fields in enumerate([*base_rows, *duplicates, (None,) * 8, (None,) * 8])
    ]


def _build_comment_stream_rows():
    base_time = parse_timestamp("2026-05-03T10:10:00")
    base_rows = [
        (
            FIRST_ID + n,
            _get_cyclic_value(TEXTS, n),
            _get_cyclic_value(TIMES, n),
            base_time,
        )
        for n in range(2 * len(TEXTS))
    ]
    # Five events exactly ten minutes apart form one burst; the next five start one microsecond past the maximum gap.
    arrival_times = [
        base_time + timedelta(minutes=10 * n, microseconds=n // 5) for n in range(10)
    ]
    burst_rows = [
        (2 * FIRST_ID + n, "Going viral!", None, arrival_time)
        for n, arrival_time in enumerate(arrival_times)
    ]
    return base_rows + base_rows[::3] + burst_rows + burst_rows[:2]


def _build_request_body_rows():
    text_bodies = [
        json.dumps({"text": text}, ensure_ascii=n % 2 == 0)
        for n, text in enumerate(TEXTS)
    ]
    edge_cases = [
        '{"text": 404}',
        '{"text": true}',
        '{"text":["good","bad"]}',
        '{"Text": "good"}',
        ' {"text":"a"} ',
    ]
    malformed = [
        None,
        "",
        "null",
        "7",
        '"good"',
        '[{"text": "good"}]',
        '{"text": "good"',
        '{"text": "good", "x',
    ]
    malformed += [
        "{'text': 'good'}",
        '{"text": "good"} x',
        '{"text": "good"}{}',
        '{"text": "good"},{}',
    ]
    return [
        (FIRST_ID + n, body)
        for n, body in enumerate(text_bodies + edge_cases + malformed)
    ]


def _build_batch_rows():
    documents = [
        {
            "comment_id": "12",
            "confidence": "0.5",
            "prediction": "neutral",
            "ingested_at": TIMES[3],
            "extra": [1],
        },
        {
            "comment_id": 2.5,
            "confidence": "high",
            "prediction": 7,
            "probabilities": {"positivo": 1},
        },
        {
            "comment_id": 3.0,
            "confidence": 1,
            "text_original": True,
            "probabilities": [0.5],
            "ingested_at": "now",
        },
        {
            "comment_id": 2**63,
            "text_clean": TEXTS[12],
            "probabilities": {"neutral": None, "negativo": 1e-7},
        },
        {},
    ]
    payloads = [
        *map(json.dumps, documents),
        *(body for _, body in _build_request_body_rows()[-12:]),
    ]
    rows = [(FIRST_ID, n, payload) for n, payload in enumerate(payloads)]
    return rows + rows


def _build_request_rows():
    date_ranges = [
        (None, None),
        ("", ""),
        (None, "2026-03-01"),
        ("2026-04-30", ""),
        ("2026-03-01", "2026-03-01"),
        ("2026-04-02", "2026-04-01"),
        ("0001-01-01", "9999-12-31"),
        ("2026-02-30", None),
        (None, "2026-3-1"),
        ("2026-03-01\n", None),
    ]
    page_params = [
        (None, None, None),
        ("", "007", ""),
        ("NEGATIVO", "9" * 30, "F" + "0" * 21 + "2A"),
        ("neutral", "1", "0" * 24),
        (None, "0", None),
        (None, "+5", None),
        (None, "٣", None),
        (None, "3", "f" * 23),
    ]
    stats_requests = [
        ("stats", "mixto", start_date, end_date, "x", "x")
        for start_date, end_date in date_ranges
    ]
    list_requests = [
        ("sentiments", sentiment, *dates, limit, cursor)
        for dates in date_ranges
        for sentiment, limit, cursor in page_params
    ]
    unknown_requests = [("Stats", None, None, None, None, None)]
    return [
        (FIRST_ID + n, *request)
        for n, request in enumerate(stats_requests + list_requests + unknown_requests)
    ]


def _build_csv_records():
    records = [
        "texto,etiqueta",
        '"two\nlines, ""quoted""",positivo',
        "",
        " ",
        '""',
        ",",
        "no label",
        "a\\,neutral",
    ]
    records += [
        '"cut off',
        "still read,NEGATIVO",
        'mid"quote,neutral',
        '"a"b,neutral',
        "a,b,",
        "a,b,c,d",
    ]
    records += ["texto,etiqueta", '"x","neu']
    filenames = ("a b+%.csv", "_Z.csv", "reseñas 😡.csv", "may/10:30 [1]{a,b}*.csv")
    return [
        (filename, n, record)
        for filename in filenames
        for n, record in enumerate(records)
    ]


def _build_dated_rows():
    new_id = 3 * FIRST_ID
    return [
        (FIRST_ID, None, None, "2026-05-01"),
        (FIRST_ID + 1, TEXTS[3], HAND_LABELS[3], "2026-05-01"),
        (new_id, "b", None, "2026-05-02"),
        (new_id, "b", "neutral", "2026-05-02"),
        (new_id, None, "positivo", "2026-05-02"),
        (new_id, "z", "positivo", "2026-05-01"),
        (new_id, "zz", "positivo", "2026-5-3"),
        (new_id + 1, "x", "neutral", "2026-02-29"),
        (None, "x", "neutral", "2026-05-01"),
    ]


EDGE_CASE_ROWS = {
    "bronze_comments": _bronze(),
    "predictions": _build_prediction_rows(),
    "comment_stream": _build_comment_stream_rows(),
    "predict_requests": _build_request_body_rows(),
    "prediction_batches": _build_batch_rows(),
    "query_requests": _build_request_rows(),
    "csv_records": _build_csv_records(),
    "dated_comments": _build_dated_rows(),
    "stop_words": [("SAY", "en"), ("back\\slash", "en"), ("${x}'\"", "en")],
    "training_runs": [
        ("v9.9.9", 0.9, 0.9, "never", 1, 1),
        ("v9.9.9", 0.6, 0.1, "2026-01-01T00:00:00", 1, 1),
        ("v9.9.9", 0.6, 0.2, "2026-01-01T00:00:00", 1, 1),
        ("v9.0.0", 0.5, 0.5, "", 1, 1),
    ],
}
