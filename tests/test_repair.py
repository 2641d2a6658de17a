"""Lookup-line repair on made-up lines imitating each defect of the hand-made files."""

from lakestar.sources import repair


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


PORT_LINES = [
    "Code,   Port, State_code",  # header, skipped
    "AAA,    ALPHA, XX  ",  # padding
    "BBB,\tBRAVO, YY ",  # tab after the comma
    "CCC,    No PORT Code (CCC)",  # only two fields
    'DDD,    "DELTA, ZZ ',  # stray leading quote
    "EEE' \t=\t'ECHO, QQ",  # key' = 'value leftover
    "FFF,  FOX, TROT, RR",  # unquoted comma inside the name
    "060,  SIXTY, SOMELAND",  # code that looks like a number
    "",  # empty line
    "   ",  # blank line
    "-XY, bad key",  # no usable key
    "GGG,",  # key only
]


def test_port_repair(spark):
    got = {r.line_no: (r.port_code, r.port_name, r.state_code) for r in repair.repair_port_lines(_lines(spark, PORT_LINES)).collect()}
    assert got == {
        2: ("AAA", "ALPHA", "XX"),
        3: ("BBB", "BRAVO", "YY"),
        4: ("CCC", "No PORT Code (CCC)", None),
        5: ("DDD", '"DELTA', "ZZ"),
        6: ("EEE", "ECHO", "QQ"),
        7: ("FFF", "FOX, TROT", "RR"),
        8: ("060", "SIXTY", "SOMELAND"),
        12: ("GGG", None, None),
    }


COUNTRY_LINES = [
    "Code, Country",
    "102, Alpha",
    "104,Beta",
    "105 Gamma",  # no comma after the code
    "107,  Delta, Epsilon and Zeta",  # unquoted commas stay in the name
    "113,  Ñuñoa-Éire",  # non-ASCII letters
    "12a, Bad",  # key not all digits
    "99999999999, Too big",  # beyond 32 bits
    "",
]


def test_country_repair_and_rejections(spark):
    lines = _lines(spark, COUNTRY_LINES)
    got = {r.line_no: (r.country_code, r.country) for r in repair.repair_country_lines(lines).collect()}
    assert got == {
        2: (102, "Alpha"),
        3: (104, "Beta"),
        4: (105, "Gamma"),
        5: (107, "Delta, Epsilon and Zeta"),
        6: (113, "Ñuñoa-Éire"),
    }
    rejected = {r.line_no for r in repair.rejected_lines(countries=lines).collect()}
    assert rejected == {7, 8, 9}


VISA_LINES = [
    "visa_code, visatype, category, description",
    " 1,  BA, Business, Visitor",  # leading spaces on the first data line
    '2, PW, Pleasure, Waiver entrant, no visa, "short stay"',  # commas and quotes in the description
    "3, SB, Student, One",
    "3, SB, Student, Two",  # repeated visa class
    "4, ZZ",  # missing category and description
]


def test_visa_repair(spark):
    got = [tuple(r) for r in repair.repair_visa_lines(_lines(spark, VISA_LINES)).orderBy("line_no").collect()]
    assert got == [
        (2, 1, "BA", "Business", "Visitor"),
        (3, 2, "PW", "Pleasure", 'Waiver entrant, no visa, "short stay"'),
        (4, 3, "SB", "Student", "One"),
        (5, 3, "SB", "Student", "Two"),
        (6, 4, "ZZ", None, None),
    ]


def test_mode_repair(spark):
    lines = _lines(spark, ["code,mode", " 1, Air", "4, Unknown", "9,  Not Reported", "x"])
    got = [tuple(r) for r in repair.repair_mode_lines(lines).orderBy("line_no").collect()]
    assert got == [(2, 1, "Air"), (3, 4, "Unknown"), (4, 9, "Not Reported")]


def test_every_data_line_is_accepted_or_rejected_once(spark):
    for lines, fix, source in (
        (PORT_LINES, repair.repair_port_lines, "ports"),
        (COUNTRY_LINES, repair.repair_country_lines, "countries"),
        (VISA_LINES, repair.repair_visa_lines, "visas"),
    ):
        df = _lines(spark, lines)
        accepted = {r.line_no for r in fix(df).collect()}
        rejected = {r.line_no for r in repair.rejected_lines(**{source: df}).collect()}
        assert accepted.isdisjoint(rejected)
        assert accepted | rejected == set(range(2, len(lines) + 1))


def test_line_separators_inside_a_line(spark):
    """Only a line feed ends a line; other separators are part of the names."""
    odd = _lines(spark, ["header", "582 , MEX\u2028ICO", "7, A\rB\x85"])
    got = {r.line_no: r.country for r in repair.repair_country_lines(odd).collect()}
    assert got == {2: "MEX\u2028ICO", 3: "A\rB\x85"}
    ports = repair.repair_port_lines(_lines(spark, ["header", "AAA, AL\rPHA, X\u2028X'"])).first()
    assert (ports.port_name, ports.state_code) == ("AL\rPHA", "X\u2028X")
    assert repair.rejected_lines(countries=odd).isEmpty()
