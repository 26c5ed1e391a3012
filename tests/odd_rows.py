"""Edge-case rows for every table. All data, including texts and chat messages, is synthetic."""

from datetime import UTC, date, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

BASE_ID = 9_000_000
TEXTS = [
    None,
    "",
    "   ",
    ' She said "no", \\ twice\\',
    'line one\r\nline two\n\n"',
    "tab\tand\xa0no-break space",
    "Café café ÉTÉ 😀😀 x_1 ½",
    "\\N",
    "#not a comment, null, NaN",
    "a",
    "ti ti ti ti ti",
]
MARKUP_TEXTS = [
    "<b>Walking</b>dogs <!-- a > b --> &amp;lt; &nbsp;x&#39;y 1 < 2 <3 <i",
    "<!-- never closed <p>kept</p>",
    "<SCRIPT type='x'>if (a<b) '</p>'</ScRiPt >after<style>p{}</style><scripts>shown</scripts>",
    "<script>never closed <?php ?><!DOCTYPE x>",
    "&#65;&#x42;&#X1F600;&#0000067;&#0;&#xD800;&#1114112;&#99999999999;&#65 &#38;lt; &amp;#65; &apos;&copy;&#xFEFF;",
    "ﬁne ﬁne résumé resume sing bed as gas",
]


def listings():
    defaults = {
        "host_id": 1,
        "data_split": "train",
        "accommodates": 2,
        "guests_included": 1,
        "price": 80.0,
    }
    defaults |= {
        "bathrooms": 1.0,
        "bedrooms": 1.0,
        "beds": 1.0,
        "latitude": 10.5,
        "longitude": 10.5,
        "room_type": "Loft",
    }
    overrides = [
        {"price": value} for value in (nan, inf, -inf, 0.0, None, 1e-7, 1850.0)
    ]
    overrides += [
        {name: value}
        for name in ("bathrooms", "beds", "latitude")
        for value in (nan, inf, None, 0.0)
    ]
    overrides += [
        {"price": 9000.0, "listing_name": name} for name in (None, "", "Z", "Z", "a")
    ]
    overrides += [
        {"zipcode": code} for code in ("", " n1", "sw1a 2aa", "1ab23c4", "abc", "é1")
    ]
    overrides += [
        {"listing_name": text, "description": text, "amenities": text} for text in TEXTS
    ]
    points = [
        (10, 10),
        (12, 10),
        (14, 12),
        (11, 11),
        (12, 12),
        (13.5, 13),
        (20.5, 20.25),
        (20.5, 20.5),
        (9, 14),
        (14.5, 14),
    ]
    overrides += [{"longitude": float(x), "latitude": float(y)} for x, y in points]
    overrides += [
        {
            "data_split": "test",
            "price": None,
            "accommodates": 99,
            "room_type": "Tree house",
            "property_type": "Tree",
        }
    ]
    overrides += [{"data_split": "test"}] * 3 + [{"data_split": "other"}]
    return [
        defaults | override | {"listing_id": BASE_ID + i}
        for i, override in enumerate(overrides)
    ]


def neighbourhoods():
    def make_ring(*points):
        return [point and {"x": point[0], "y": point[1]} for point in points]

    exterior = make_ring((10, 10), (14, 10), (14, 14), None, (10, 14), (None, 3))
    hole = make_ring((11, 11), (13, 11), (13, 13), (11, 13), (11, 11))
    island = make_ring((20, 20), (21, 20), (21, 21))
    return [
        {
            "shape_no": 900,
            "neighbourhood": "Frame and Isle",
            "rings": [exterior, None, hole, island, []],
        },
        {
            "shape_no": 901,
            "neighbourhood": "A Cover",
            "rings": [make_ring((11.5, 11.5), (15, 11.5), (15, 15), (11.5, 15))],
        },
        {"shape_no": 902, "neighbourhood": "Nothing", "rings": []},
    ]


def listing_reviews():
    rows = [
        {"listing_id": BASE_ID + i % 3, "comment_text": text}
        for i, text in enumerate(TEXTS)
    ]
    for i, listing in enumerate(listings()):
        days = [
            date(2017, 1, 1) + timedelta(i * step * (i % 5)) if i % 4 else None
            for step in range(i % 7)
        ]
        rows += [
            {"listing_id": listing["listing_id"], "review_date": day, "reviewer_id": 1}
            for day in days
        ]
    rows = [
        row | {"review_id": BASE_ID + i}
        for i, row in enumerate([*rows, {"listing_id": -1}])
    ]
    return rows + rows[:12] + [rows[10]] * 40


def listing_calendar():
    flags = [None, "", "T", " t", "t", "t", "f"]
    rows = [
        {"listing_id": BASE_ID, "calendar_date": date(2021, 1, 1), "available": flag}
        for flag in flags
    ]
    return rows + [
        {"listing_id": BASE_ID + 1},
        {"listing_id": BASE_ID + 2, "available": "f"},
    ]


def tournaments():
    def make_team(mask, *players):
        return {
            "team": {"id": 1},
            "mask": mask,
            "members": [{"player": {"id": player}} for player in players],
        }

    malformed_teams = [
        make_team("10X?1😀11", 1, 1, None, 2),
        None,
        make_team(None, 3),
        {"mask": "01X11101", "members": [None, {}]},
        make_team("11X0110", 2, 3),
    ]
    rng = np.random.default_rng(0)
    random_teams = [
        [
            make_team(
                "".join(rng.choice(list("01"), 9)), 1, *rng.integers(2, 30, 3).tolist()
            )
            for _ in range(8)
        ]
        for _ in range(5)
    ]
    seasons = [
        ("2019", malformed_teams),
        ("2019", None),
        ("2019", []),
        ("2019", [make_team("", 1), make_team("11", 2)]),
        (None, malformed_teams),
    ]
    seasons += [("2019", teams) for teams in random_teams[:3]] + [
        ("2020", teams + teams[:2]) for teams in random_teams[3:]
    ]
    seasons += [
        ("2020", malformed_teams),
        ("2020", [make_team("1", 1), make_team("0", BASE_ID), make_team("X1", 2)]),
    ]
    seasons += [("2020", [make_team("", 1), make_team("11", 2)])]
    return [
        {
            "tourn_id": BASE_ID - i,
            "tourn_name": "Cup",
            "date_start": year and f"{year}-12-31T23:30:00-05:00",
            "teams": teams,
        }
        for i, (year, teams) in enumerate(seasons)
    ]


def dialogues():
    genres = [None, "[]", "[u'crime', 'drama', u'']", "['open"]
    return [
        {
            "dialogue_id": BASE_ID - i,
            "movie_id": BASE_ID + (i > 0),
            "data_split": "train",
            "dialogue": text,
            "genres": genres[i % 4],
        }
        for i, text in enumerate(TEXTS + MARKUP_TEXTS * 3)
    ]


def sentence_pairs():
    outputs = [
        [],
        [None, "ti"],
        ["<eos>", "ti"],
        ["<sos>", "ti", "ti", "<pad>", "ti", "ti", "Ti"],
        None,
    ]
    rows = [{"data_split": "train", "src": text, "trg": text} for text in TEXTS * 3]
    rows += [
        {
            "data_split": "test",
            "src": "ti . ? ti",
            "trg": TEXTS[-1],
            "model_tokens": output,
        }
        for output in outputs
    ]
    rows += [
        {"data_split": "lone", "model_tokens": []},
        {"data_split": "valid", "trg": "ti unheard . " * 15},
    ]
    return [row | {"pair_id": BASE_ID + i} for i, row in enumerate(rows)]


def lexicon():
    ramp = [i / 10 for i in range(25)]
    vectors = {
        "a": ramp,
        "two words%20": ramp,
        "7": [2 * value for value in ramp],
        "she": [nan, *ramp[1:]],
    }
    vectors |= {
        "said": [None, *ramp[1:]],
        "twice": [0.0] * 25,
        "line": [*ramp, 1.0],
        "tab": [],
        "": ramp[::-1],
    }
    rows = [
        {"word": word, "lang": "trg", "word_vector": vector, "valence": -1.5}
        for word, vector in vectors.items()
    ]
    rows += [
        {
            "word": "a",
            "lang": "src",
            "word_vector": ramp,
            "translations": ["a", "a", None, "she", ""],
            "dict_split": "train",
        }
    ]
    return [row | {"is_stop": False} for row in rows]


def car_photos():
    rng = np.random.default_rng(1)
    boxes = [
        None,
        [],
        [[1, 1], [2, 2], [3, 1]],
        [[1, 1], None, [3, None], [4, 4, 4]],
        [[5, 5]] * 4,
    ]
    boxes += (
        rng.integers(-3, 15, (150, 4, 2)).tolist()
        + (rng.integers(0, 4, (60, 4, 2)) * 3).tolist()
    )
    plates = [None] + [
        {"box": box, "text": ["A1", "", None, "аA😀"][i % 4]}
        for i, box in enumerate(boxes)
    ]

    def make_frames(*class_ids):
        return np.eye(23)[[*class_ids, *[0] * (16 - len(class_ids))]].tolist()

    detections = [
        None,
        {"score": 0.99, "box_frames": make_frames(1, 1, 0, 1, 22)},
        {
            "x_min": 5,
            "score": 0.99,
            "box_frames": make_frames(3, 4),
            "quad_frames": make_frames(2, 4),
        },
        {
            "x_min": 5,
            "score": 0.94,
            "box_frames": make_frames(5)[1:],
            "quad_frames": [[nan] * 23] * 16,
        },
        {
            "x_min": -1,
            "score": 1.0,
            "box_frames": [None] * 16,
            "quad_frames": make_frames(11),
        },
        *(
            {"x_min": 0, "score": score, "box_frames": make_frames(7)}
            for score in (0.93, nan, inf, None)
        ),
    ]
    sizes = [(12, 10), (257, 256), (256, 259), (0, 5), (None, 5)]
    rows = [
        {"width": width, "height": height, "nums": plates[: 250 if width == 12 else 12]}
        for width, height in sizes
    ]
    rows += [{"nums": []}, {"detections": []}, {"detections": detections}]
    return [
        row | {"photo_id": BASE_ID + i, "file_name": f"odd/{i}.jpg"}
        for i, row in enumerate(rows)
    ]


def image_files():
    rng = np.random.default_rng(2)

    def make_image(shape, low, high, spacing=(0.7, 1.0, 2.5)):
        values = rng.uniform(low, high, np.prod(shape)).round(2).tolist()
        return dict(zip(("nx", "ny", "nz"), shape)) | {
            "voxels": values,
            "spacing": spacing,
        }

    def make_mask(shape, density):
        return make_image(shape, 0, 1) | {
            "voxels": (2.0 * (rng.random(np.prod(shape)) < density)).tolist()
        }

    def make_scan(shape=(9, 10, 5), **overrides):
        files = {
            "ct": make_image(shape, -3000, 1600),
            "pt": make_image(shape, 0, 9),
            "mask": make_mask(shape, 0.02),
        }
        return (
            files
            | {
                "prob_a": make_image(shape, -0.2, 1.2),
                "prob_b": make_image(shape, 0, 0.55),
            }
            | overrides
        )

    tiny = (2, 1, 1)
    cases = [make_scan() for _ in range(4)] + [
        make_scan(
            mask=make_mask((9, 10, 5), 0),
            pt=make_image((9, 10, 5), 3.3, 3.3, (1.0, 1.0, 1.0)),
        ),
        make_scan(mask=make_mask((10, 9, 5), 1), prob_a=make_image((10, 9, 5), 0, 1)),
        make_scan((1, 1, 1), mask=None, prob_b=None),
        make_scan(
            tiny,
            pt=None,
            prob_a=None,
            mask=make_mask(tiny, 1),
            prob_b=make_image(tiny, 0.5, 0.5),
        ),
        make_scan(
            tiny,
            ct=make_image(tiny, 0, 1, (1.0, nan, 1.0)),
            pt=make_image(tiny, 0, 1, (1.0, 0.0, 1.0)),
            mask={},
        ),
        *(
            make_scan(tiny, ct=make_image(tiny, 0, 1) | {"voxels": [0.0, invalid]})
            for invalid in (nan, inf, -inf, None)
        ),
        make_scan(
            tiny,
            pt=make_image(tiny, 0, 1) | {"nx": -2, "ny": -1},
            ct=make_image(tiny, 0, 1) | {"nx": 2**30, "ny": 2**30, "nz": 2**30},
        ),
        {
            "photo": make_image((5, 3, 3), 0, 255),
            "photo_mask": make_mask((5, 3, 1), 0.5),
        },
        {"photo": make_image((1, 2, 3), 7, 7), "photo_mask": make_mask((1, 2, 1), 0)},
        {"photo": make_image((4, 2, 1), 0, 255), "photo_mask": make_mask((2, 4, 1), 1)},
    ]
    folders = ["train/two_words/", "test\\back\\", "", "_odd/.hidden 100%+/"]
    return [
        file
        | {
            "file_path": f"{folders[i % 4]}case{BASE_ID + i}_{kind}",
            "case_id": BASE_ID + i,
            "kind": kind,
        }
        for i, files in enumerate(cases)
        for kind, file in files.items()
        if file is not None
    ]


def transitions():
    def make_episode(env, run_id, steps):
        defaults = {
            "env": env,
            "run_id": BASE_ID + run_id,
            "phase": "val",
            "reward": 1.0,
            "done": False,
        }
        return [defaults | {"step_no": i} | step for i, step in enumerate(steps)]

    walker = {
        "state_vec": [0.5] * 19,
        "action_vec": [0.1] * 5,
        "old_prob": 0.5,
        "new_prob": 0.9,
        "critic_value": 0.0,
    }
    overrides = [
        {name: value}
        for name in ("reward", "critic_value", "old_prob")
        for value in (nan, inf, None, -0.0)
    ]
    overrides += [{"state_vec": [value] * 19} for value in (nan, None)] + [
        {"step_no": 5000},
        {"step_no": 70_000},
    ]
    cards = {
        "state_vec": [0.0, -0.5],
        "action_vec": [2.0],
        "next_state_vec": [-0.0, -0.5],
    }
    hands = [
        {},
        {"action_vec": [10.0]},
        {"done": True},
        {"state_vec": []},
        {"next_state_vec": [None]},
        {"reward": nan},
    ]
    board = {"state_vec": [0.0] * 9, "next_state_vec": [-0.5] * 9}
    episodes = [
        make_episode("walker", 0, [walker | override for override in overrides]),
        make_episode("walker", 1, [{"reward": None}]),
        *(make_episode("cards", 2, [cards | hand]) for hand in hands),
        make_episode("cards", 2, [{"phase": "warmup"}]),
        make_episode(
            "board", 3, [board, board, {"step_no": 4, "done": True, "reward": 0.25}]
        ),
        make_episode("board", 3, [board | {"done": True}, board]),
    ]
    rows = [
        step | {"episode_id": BASE_ID + i, "epoch_no": i}
        for i, steps in enumerate(episodes)
        for step in steps
    ]
    return rows + rows[:20]


def bot_updates():
    rng = np.random.default_rng(3)
    handlers = ["choose_mode", "first_answer", "second_answer", None]
    timestamp = datetime(2022, 3, 5, tzinfo=UTC)
    rows = []
    for update_id in (BASE_ID + rng.permutation(500)).tolist():
        timestamp += timedelta(
            microseconds=int(rng.choice([0, 1, 50_000, 99_999, 100_000]))
        )
        row = {
            "update_id": update_id,
            "sent_at": timestamp,
            "user_id": BASE_ID,
            "true_label": rng.choice(["ab", "ab", "c", None]),
        }
        row["handler_name"] = rng.choice(handlers, p=[0.05, 0.45, 0.45, 0.05])
        rows.append(
            row
            | {
                "message_text": rng.choice(["AB", "ab ", "c", None]),
                "model_label": rng.choice(["ab", "AB", None]),
            }
        )
    return rows + rows[::7]


def documents():
    return [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([*TEXTS, "Ab😀 " * 64 + "z", "x" * 128, "y" * 129], 1)
    ]


def labels():
    return [
        {"doc_id": -i, "toxic": toxic}
        for i, toxic in enumerate([1, 0, 0, 1, None, 2, 0], 1)
    ] + [{"doc_id": BASE_ID, "toxic": 1}]


def pages():
    return [
        {"page_id": BASE_ID + i, "html": html}
        for i, html in enumerate(TEXTS + MARKUP_TEXTS)
    ]


def embeddings():
    ones = [1.0] * 64
    vectors = [
        None,
        [],
        [0.0] * 64,
        [nan, *ones[1:]],
        [None, *ones[1:]],
        [800.0, 800.0, 799.0],
        *[ones] * 12,
        [0.5] * 64,
    ]
    return [
        {
            "vec_id": BASE_ID + i,
            "embedding": vector,
            "label": [2, None, 0, 64, -1][i % 5],
        }
        for i, vector in enumerate(vectors)
    ]


def events():
    cases = [
        (None, 1.0),
        (None, 3.0),
        ("", 1e9),
        ("only odd", nan),
        ("only odd", None),
        ("click", inf),
    ]
    return [
        {"event_id": BASE_ID, "event_type": event_type, "value": value}
        for event_type, value in cases
    ]


def lineitem():
    return [
        {"l_orderkey": BASE_ID, "l_extendedprice": price, "l_returnflag": flag}
        for price in (1.0, 2.0, nan, None)
        for flag in (None, "A")
    ]


def orders():
    return [{"o_orderkey": -1}, {"o_orderkey": -2, "o_totalprice": nan}]


EDGE_CASE_ROWS = (
    listings,
    neighbourhoods,
    listing_reviews,
    listing_calendar,
    tournaments,
    dialogues,
    sentence_pairs,
    lexicon,
    car_photos,
    image_files,
    transitions,
    bot_updates,
    documents,
    labels,
    pages,
    embeddings,
    events,
    lineitem,
    orders,
)


def write_edge_case_tables(source_dir, target_dir):
    """Copy each table from `source_dir` to `target_dir`, appending its edge-case rows."""
    for make_rows in EDGE_CASE_ROWS:
        file_name = f"{make_rows.__name__}.parquet"
        table = pq.read_table(source_dir / file_name)
        edge_cases = pa.Table.from_pylist(make_rows(), table.schema)
        if make_rows is lexicon:
            table = table.filter(~pc.field("word").isin(edge_cases["word"]))
        pq.write_table(pa.concat_tables([table, edge_cases]), target_dir / file_name)
    return str(target_dir)
