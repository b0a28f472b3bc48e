"""Generate a full cadastre dataset from small value pools to force key and value collisions.

All names, tax IDs and corrupt files are synthetic test data.
"""

import math
import zipfile
from datetime import date, datetime
from random import Random

from claimbook.schemas import AREA_LAYERS
from tests.support import archives, shapes

REGISTERED_PROCESS_IDS = [f"{number}/2000" for number in range(1, 19)] + [
    "",
    "é/1",
    "\U0001f5fa",
    "�",
]
PROCESS_IDS = [
    *REGISTERED_PROCESS_IDS,
    *REGISTERED_PROCESS_IDS[:3] * 4,
    None,
    None,
    " 1/2000",
    "02-2000",
    "3./2000",
    "0.",
    "9/9",
]
PERSON_IDS = [None, -5, *range(1, 25), 2**62]
CODES = [None, 1, 1, 2, 3, 99]
DAYS = [None, date(1960, 1, 1), date(1999, 12, 31), date(2000, 1, 1), date(2030, 1, 1)]
DAYS += [date(2000 + n // 3, 1 + n % 3 * 4, 15) for n in range(20)]
TIMESTAMPS = [
    None,
    datetime(1901, 1, 1),
    datetime(2099, 12, 31),
    datetime(2018, 3, 11, 2, 30, 0, 7),
]
TIMESTAMPS += [
    datetime(day.year, day.month, day.day, hour) for day in DAYS[1:] for hour in (0, 23)
]
AREAS = [None, 0.0, -0.0, 1.5, 1.5, 1.5, 36.0, 144.0, -2.25]
FIDS = [-(2**63), 2**63 - 1, 2**40, *range(-5, 200)]
NAMES = [
    None,
    "",
    " ",
    "José Ltda",
    "JOSÉ  LTDA ",
    "jose\tltda",
    "Ana",
    "ana",
    "Zé; Cia",
    "😀",
]
NAMES += [f"Holder {number}" for number in range(20)]
TAX_IDS = [None, "", "000.000", "x", "12-3", "123", "0123", *map(str, range(40, 60))]


def generate_edge_case_tables(seed):
    rng = Random(seed)

    def make_rows(count, **pools):
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def make_keyed_rows(key, values, **pools):
        return [
            row | {key: value}
            for value, row in zip(values, make_rows(len(values), **pools))
        ]

    shape_pool = _generate_shape_pool(rng)
    area_pools = {"process_id": PROCESS_IDS, "area_ha": AREAS, "shape": shape_pool}
    layers = {
        "active_areas": make_keyed_rows("fid", FIDS[:120], **area_pools),
        "available_areas": make_keyed_rows("fid", FIDS[:40], **area_pools),
        "leased_areas": make_keyed_rows(
            "fid", FIDS[:40], lessor_process_id=PROCESS_IDS, **area_pools
        ),
    }
    features = [row for layer in layers.values() for row in layer]
    for original in rng.sample(features, 40):
        rng.choice(features).update(
            {name: original[name] for name in rng.sample(list(area_pools), 3)}
        )
        rng.choice(features).update(
            process_id=original["process_id"], shape=_reverse_rings(original["shape"])
        )
    for row, non_finite in zip(layers["leased_areas"], [math.nan, math.nan, math.inf]):
        row.update(process_id="4/2000", area_ha=non_finite, shape=shape_pool[-1])

    registry = make_keyed_rows(
        "fid",
        rng.sample(FIDS, 45),
        process_id=[*REGISTERED_PROCESS_IDS, None],
        active_flag=[*"SSSSSSSSSNs", "S ", None],
        request_type_id=[None, *[1, 2] * 5],
        phase_id=CODES,
        regional_office_id=CODES,
        filing_office_id=CODES,
        filed_at=TIMESTAMPS,
        parent_process_id=[*REGISTERED_PROCESS_IDS, None, None, "9/9"],
    )
    events = make_keyed_rows(
        "event_id",
        rng.sample(range(-50, 900), 400),
        process_id=PROCESS_IDS,
        event_type_id=CODES,
        event_ts=TIMESTAMPS,
        recorded_at=TIMESTAMPS,
        remark=[None, "", 'a "b",\nc'],
    )
    code_list_names = (
        "event",
        "phase",
        "regional_office",
        "filing_office",
        "substance",
        "substance_use",
        "card",
    )
    return layers | {
        "process_registry": registry,
        "process_events": events + rng.choices(events, k=60),
        "holders": make_keyed_rows(
            "person_id", PERSON_IDS[1:-3], holder_name=NAMES, tax_id=TAX_IDS
        ),
        "process_holders": make_rows(
            260,
            process_id=PROCESS_IDS,
            person_id=PERSON_IDS + [1, 2] * 5,
            link_kind=[*["holder"] * 8, "Holder", "agent", None],
            start_date=DAYS,
            end_date=DAYS + [None] * 2,
        ),
        "process_substances": make_rows(
            90, process_id=PROCESS_IDS, substance_id=CODES, use_id=CODES
        ),
        "process_municipalities": make_rows(
            70, process_id=PROCESS_IDS, municipality_id=[*range(9), None]
        ),
        "municipalities": _generate_municipalities(rng),
        "code_lists": [
            row | {"list_name": name}
            for name in code_list_names
            for row in make_keyed_rows(
                "code_id",
                [1, 2, 3, 7],
                code_label=[None, "a", "B", "é"],
                reference_date=DAYS,
            )
        ],
        "snapshot_runs": _generate_runs(rng, registry, events),
    }


def _scale_and_translate(rng, shape):
    """Randomly scale a grid shape and translate it near the origin, where all tile borders meet."""
    scale = rng.choice([1, 200, 200, 200, 512, 512, 3000])
    x, y = (rng.randint(-8, 8) * rng.choice([200, 1024]) for _ in "xy")
    return shapes.map_vertices(
        shape, lambda v: (x + v[0] * scale, y + v[1] * scale, *v[2:])
    )


def _generate_shape_pool(rng):
    known_shapes = [shapes.parse_text(wkt) for wkt, *_ in shapes.KNOWN_SHAPES.values()]
    boxes = [
        shapes.PlainShape([[shapes.box(0, 0, rng.randint(1, 4), 2)]]) for _ in range(30)
    ]
    random_shapes = [shapes.random_shape(rng) for _ in range(25)]
    square = shapes.known("square")
    unreadable = [
        None,
        b"",
        b"\x07junk",
        square[:-3],
        b"\x01\x01\x00\x00\x00" + bytes(16),
    ]
    return unreadable + [
        shapes.write(
            _scale_and_translate(rng, shape),
            rng.choice("<<>"),
            rng.choice([None, None, 4674]),
        )
        for shape in known_shapes + random_shapes + boxes
    ]


def _reverse_rings(wkb):
    """Return the same geometry with the winding order of each ring reversed."""
    shape = shapes.read(wkb)
    return shape and shapes.write(
        shape._replace(polygons=[[r[::-1] for r in p] for p in shape.polygons])
    )


def _generate_municipalities(rng):
    zigzag = [(x, 300 * (x // 250 % 2)) for x in range(-9000, 9001, 250)]
    boundaries = [
        shapes.polygon(
            [*zigzag, (9000, 9000), (-9000, 9000), zigzag[0]],
            shapes.box(1000, 1000, 2000),
        ),
        shapes.polygon([*zigzag[:37], (0, -9000), (-9000, -9000), zigzag[0]]),
        shapes.polygon([(0, 0), (9000, -9000), (9000, 0), (0, -9000), (0, 0)]),
        shapes.polygon(shapes.box(1000, 1000, 2000)),
        shapes.polygon(shapes.box(900_000, 0, 10)),
        shapes.known("empty"),
        None,
    ]
    return [
        {
            "municipality_id": municipality_id,
            "state_code": rng.choice(["QA", "QB", "qa", None]),
            "shape": boundary,
        }
        for municipality_id, boundary in enumerate(boundaries)
    ]


def _generate_runs(rng, registry, events):
    wkt_pool = [
        None,
        "see paper file",
        "POLYGON ((0 0,1 1",
        "polygon  z((0 0 1,2 0 1,2 2 -0.0,0 0 1)) ",
    ]
    wkt_pool += [wkt for wkt, *_ in shapes.KNOWN_SHAPES.values()][::4]

    def make_layers():
        pools = {
            "process_id": PROCESS_IDS[:4] + [None],
            "area_ha": [None, 1.5, 1.5],
            "shape": wkt_pool,
        }
        areas = {
            name: [
                {"fid": fid}
                | {column: rng.choice(pool) for column, pool in pools.items()}
                for fid in range(rng.choice([0, 3, 12]))
            ]
            for name in AREA_LAYERS
        }
        return areas | {
            "process_registry": rng.sample(registry, 30),
            "process_events": events[:5] * 2,
        }

    first, second = make_layers(), make_layers()
    payloads = [
        *[archives.build_zip(archives.members(**first))] * 6,
        *[archives.build_zip(archives.members(**second))] * 4,
        archives.build_zip(archives.members(**first), zipfile.ZIP_STORED),
        archives.build_zip(
            archives.members(**first | {"process_events": events[:5] * 3})
        ),
        archives.build_zip(
            archives.members(**first | {"process_registry": second["process_registry"]})
        ),
        archives.build_zip(archives.members()),
        archives.build_zip(archives.members(**first | {"holders": None})),
        archives.build_zip(
            archives.members(**first | {"process_registry": registry[:2] * 2})
        ),
        archives.build_zip([*archives.members(), ("../up.txt", b"x")]),
        b"",
        b"<html>try later</html>",
        None,
    ]
    return [
        archives.run(
            run_id,
            rng.choice(payloads),
            source_id=rng.choice([1, 1, 1, 2, 3, -4]),
            day=rng.randint(10, 34),
            status=rng.choice([*[200] * 12, 299, 300, None]),
            interrupted=rng.random() < 0.1,
        )
        for run_id in rng.sample(range(1, 500), 90)
    ] + [archives.run(0, None, source_id=5, day=12, status=None)]
