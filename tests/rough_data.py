"""Generate landing tables with unusually dirty and skewed data.

All rows, including the corrupted text, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, timedelta
from random import Random

from careflow import schemas
from tests.builders import (
    make_admission,
    make_bed_file,
    make_bed_report,
    day_timestamp,
    make_page,
)

MUNICIPALITY_CODES = [350010 + 10 * i for i in range(24)]
MUNICIPALITY_NAMES = [
    "São José",
    "Vila Alta",
    "Açaí d'Oeste",
    "Ribeirão",
    "Ribeirao",
    "Jaú",
]

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "x",
    "-1",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "\t3",
    "3\n",
    "1,5",
    "٣",
]
EDGE_CASE_NUMBERS += [
    "1e999",
    "--1",
    "1e",
    ".",
    " 4 ",
    "+7",
    "2.5",
    ".5",
    "5.",
    "1e2",
    "-0.00",
    "-0.4",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20240230",
    "2024-02-01",
    "00000101",
    "19000101",
    "99991231",
    " 20240201",
]
EDGE_CASE_VALUES = {
    "n_aih": [None, -5, 2**62],
    "uf_zi": [None, "", "3", " 350000", "990000"],
    "ano_cmpt": [None, "24", "2024 ", "2025"],
    "mes_cmpt": [None, "2", "13", "00"],
    "munic_res": EDGE_CASE_NUMBERS + ["999999"],
    "munic_mov": EDGE_CASE_NUMBERS + ["350010 ", "3000000000"],
    "dt_inter": EDGE_CASE_DATES,
    "dt_saida": EDGE_CASE_DATES,
    "dias_perm": EDGE_CASE_NUMBERS + ["3000000000", "2147483647", "90", "91"],
    "val_tot": EDGE_CASE_NUMBERS + ["R$ 5.00", "0", "1.005", "0.125", "98765432109.87"],
    "idade": EDGE_CASE_NUMBERS + ["999", "2147483647"],
    "sexo": [None, "2", " 1", "F"],
    "diag_princ": [None, "", "  ", " a01 ", "é10", "9X", "B20 " + "nota " * 300],
    "cnes": EDGE_CASE_NUMBERS + ["N/A", "1"],
}


def _hot(rng: Random, values: list):
    """Return the first value (the hot key) with probability 1/3, otherwise a uniform choice."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_admission(rng: Random) -> dict:
    year = rng.choice([2023, 2024, 2024])
    month = _hot(rng, [2, 6, 8, 12, *range(1, 13)])
    cnes = _hot(rng, list(range(1, 41)))
    stay_days = rng.choice([0, 1, 2, 3, 5, 8, 40, 120])
    admission_date = date(year, month, rng.randint(1, 28))
    path_prefix = _hot(rng, ["landing/", "landing/reenvio/", "cache/", ""])
    row = make_admission(
        n_aih=rng.randint(1, 1500),
        uf_zi=rng.choice(["350000", "351234", "330455"]),
        ano_cmpt=str(year),
        mes_cmpt=f"{month:02d}",
        munic_res=str(rng.choice(MUNICIPALITY_CODES)),
        munic_mov=str(
            MUNICIPALITY_CODES[(cnes + (rng.random() < 0.05)) % len(MUNICIPALITY_CODES)]
        ),
        dt_inter=f"{admission_date:%Y%m%d}",
        dt_saida=f"{admission_date + timedelta(stay_days):%Y%m%d}",
        dias_perm=str(stay_days),
        val_tot=f"{rng.lognormvariate(6, 1):.2f}",
        idade=str(rng.randint(0, 99)),
        sexo=rng.choice("13"),
        diag_princ=_hot(rng, ["A01", "B20", "F200", "F31", "J18", "K35", "O80"]),
        cnes=f"{cnes:07d}",
        file_path=f"{path_prefix}{rng.choice(['RD', 'RD', 'RJ'])}SP{year % 100}{month:02d}.parquet",
        landed_at=day_timestamp(
            rng.choice([0, 60.9, 200.5, 365.99, 366, 400.1, 480.6])
        ),
    )
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.08
    }


def _generate_bed_report(rng: Random) -> dict:
    total_beds = rng.randint(0, 12)
    row = make_bed_report(
        comp=rng.choice([202300, 202400, 202400]) + _hot(rng, [2, *range(1, 13)]),
        cnes=f"{_hot(rng, list(range(1, 36)) + [77]):07d}",
        counts=[
            rng.choice([total_beds // divisor] * 9 + [None, -1, 30])
            for divisor in (1, 2, 3, 4)
        ],
        uf=rng.choice(["SP", "SP", "RJ"]),
        municipio=rng.choice(
            [*MUNICIPALITY_NAMES, "SAO JOSE", " SÃO JOSÉ ", "JAÚ", "NENHURES"]
        ),
        nome_estabelecimento=rng.choice(
            ["HOSPITAL; ANEXO", 'CASA "SÃO", II', "A\\", "Z" * 5000]
        ),
    )
    edge_cases = {
        "comp": [None, 202413, 2402, -202402, 202501, 201912],
        "uf": [None, "sp", " SP", "XX"],
        "cnes": [None, "N/A", "1", " 2", "2.6"],
        "municipio": [None],
        "nome_estabelecimento": [None],
    }
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.08
    }


def _generate_bed_file(rng: Random, file_id: int) -> dict:
    columns = rng.sample([*schemas.BEDS.names, "outra"], rng.choice([10, 10, 9]))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=rng.choice(",;"),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writerow([name.upper() for name in columns])
    for _ in range(0 if file_id == 1 else 60):
        report = _generate_bed_report(rng)
        if rng.random() < 0.1:
            report["leitos_sus"] = rng.choice(["N/D", "+3", " 3", "1.0", "99999999999"])
        fields = [report.get(name) for name in columns]
        writer.writerow(rng.choice([fields] * 17 + [fields[:-1], [*fields, ""], []]))
    content = buffer.getvalue()
    return make_bed_file(
        file_id, rng.choice([content, content.rstrip("\r\n")]), 370 + file_id % 3
    )


def _generate_facility(rng: Random) -> dict:
    cnes = _hot(rng, list(range(1, 200)))
    record = {
        "codigo_cnes": cnes,
        "codigo_uf": rng.choice([35] * 6 + [33, 35.0, "35"]),
        "codigo_municipio": MUNICIPALITY_CODES[cnes % len(MUNICIPALITY_CODES)],
        "nome_fantasia": _hot(rng, ["CLÍNICA UM", "CLÍNICA UM", 'POSTO "B"', "null"]),
        "bairro_estabelecimento": "CENTRO",
        "estabelecimento_possui_atendimento_hospitalar": cnes % 2,
        "estabelecimento_possui_centro_cirurgico": int(cnes % 5 == 0),
        "latitude_estabelecimento_decimo_grau": rng.uniform(-24, -22),
        "longitude_estabelecimento_decimo_grau": rng.uniform(-48, -46),
        "endereco": {
            "numero": "7",
            "acesso": {"rampa": True, "andar": 2, "a": {"b": {"c": 1}}},
        },
        "servicos": rng.choice([[], ["urgência", "imagem"], ["x", None], ["x", 1]]),
    }
    edge_cases = [None, "12", 12.5, 400, True, [], {}, {"valor": 1}]
    record |= {name: rng.choice(edge_cases) for name in record if rng.random() < 0.04}
    return {name: value for name, value in record.items() if rng.random() > 0.02}


def _feed(
    rng: Random, feed_id: str, num_pages: int, page_size: int, fault_rate: float
) -> list[dict]:
    pages, records, state_code = [], [], rng.choice([35, 35, 35, 33])
    for page_no in sorted(rng.sample(range(num_pages + 2), num_pages)):
        if records and rng.random() < fault_rate:
            records = [dict(reversed(record.items())) for record in records]
        else:
            records = [_generate_facility(rng) for _ in range(page_size)]
        elements = rng.choice([records, records, [7, None, *records, "{}", [{}]]])
        body = rng.choice([elements, {"total": 1, "estabelecimentos": elements}])
        text = " " + json.dumps(
            body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        if rng.random() < fault_rate:
            text = rng.choice(
                [None, "", text[:-9], "<html>", '{"erro": 1}', "[]", "[1]", "null"]
            )
        pages.append(
            make_page(
                page_no,
                text,
                feed_id,
                rng.choice([5, 90, 181.99, 182, 300]),
                state_code,
            )
        )
    return pages


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return rows keyed by table name. A third of the admissions are duplicates of one row."""
    rng = Random(seed)
    admissions = [_generate_admission(rng) for _ in range(2000)] + [
        make_admission()
    ] * 1000
    pages = [
        row
        for feed_no in range(14)
        for row in _feed(rng, f"short-{feed_no}", 6, 8, 0.12)
    ]
    pages += _feed(rng, "long", 104, 1, 0) + _feed(rng, "wide", 6, 150, 0)
    pages += rng.sample(pages, 30)
    rng.shuffle(admissions)
    rng.shuffle(pages)
    return {
        "admissions": admissions,
        "beds": [_generate_bed_report(rng) for _ in range(900)],
        "bed_files": [
            make_bed_file(0, ""),
            *(_generate_bed_file(rng, file_id) for file_id in range(1, 12)),
        ],
        "facility_pages": pages,
        "municipality_locations": [
            {"municipio_codigo": str(code), "latitude": latitude, "longitude": -47.0}
            for code, latitude in zip(
                MUNICIPALITY_CODES, [-23.0, -23.0, None, -2310.0, -23.3, -10.0]
            )
        ],
        "municipalities": [
            {
                "municipio_codigo": str(code),
                "nome": name,
                "uf": "SP",
                "populacao": population,
            }
            for code, name, population in zip(
                MUNICIPALITY_CODES, MUNICIPALITY_NAMES, [5000, 0, None, -3, 120, 999]
            )
        ],
    }
