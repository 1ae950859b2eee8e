"""Display-name cleaning on hand-made contact rows."""

import pytest

from mailframe.operators import contacts

# Invented names and addresses, written to exercise each cleaning rule.
CASES = [
    ("Doe, Jane", "j@a.test", "Jane Doe"),
    ("DOE, JANE", "j@a.test", "JANE DOE"),
    ("AL mcKay", "j@a.test", "Al Mckay"),
    ("ann o'neil-smith", "j@a.test", "Ann O'Neil-Smith"),
    ("j. doe2", "j@a.test", "j. doe2"),
    ("Doe, Jane </O=ACME/OU=NA/CN=JDOE>", "j@a.test", "Jane Doe"),
    ("Jane Doe &lt;/O=ACME/CN=JDOE&gt;", "j@a.test", "Jane Doe"),
    ("=?utf-8?q?Ren=C3=A9e_Roy?=", "r@a.test", "Renée Roy"),
    ("Acme, Inc", "a@a.test", "Acme, Inc"),
    ("Prince, Ada", "a@a.test", "Prince, Ada"),
    ("Jane Doe (Sales)", "j@a.test", "Jane Doe (Sales"),
    ("jane@a.test", "jane@a.test", None),
    ("42", None, None),
    ("", "x@a.test", None),
    (None, "x@a.test", None),
    ("  'Quoted  Name' ", None, "Quoted Name"),
    ("X", "mary_ann@a.test", "Mary Ann"),
]


@pytest.fixture(scope="module")
def normalized(spark):
    data = [(i, raw, email) for i, (raw, email, _) in enumerate(CASES)]
    df = spark.createDataFrame(data, "contact_id long, raw_name string, email string")
    return {r.contact_id: r for r in contacts.names_normalized(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_display_name(normalized, i):
    assert normalized[i].display_name == CASES[i][2]


def test_stages_and_derived_names(spark):
    df = spark.createDataFrame([
        (1, "  Doe,   Jane  ", "Jane_Doe+ops@A.Test"),
        (2, "=?iso-8859-1?b?SvxyZ2Vu?= &amp; Co", "no-at-sign"),
        (3, None, "x1@a.test"),
    ], "contact_id long, raw_name string, email string")
    dec = {r.contact_id: r.name_decoded for r in contacts.names_decoded(df).collect()}
    assert dec == {1: "Doe,   Jane", 2: "Jürgen & Co", 3: None}
    trimmed = {r.contact_id: r.name_trimmed for r in contacts.names_trimmed(df).collect()}
    assert trimmed[1] == "Doe, Jane"
    derived = {r.contact_id: r.derived_name for r in contacts.names_from_address(df).collect()}
    assert derived == {1: "Jane Doe Ops", 2: None, 3: None}
    dom = {r.contact_id: r.domain for r in contacts.address_domains(df).collect()}
    assert dom == {1: "a.test", 2: None, 3: "a.test"}


def test_contact_directory_picks_longest_then_first(spark):
    df = spark.createDataFrame([
        (1, "Jo Roy", " JR@A.test "),
        (2, "Joanne Roy", "jr@a.test"),
        (3, "Joanna Roy", "jr@a.test"),
        (4, None, "jr@a.test"),
        (5, "Solo", "nodomain"),
    ], "contact_id long, raw_name string, email string")
    out = contacts.contact_directory(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.email, r.domain, r.contacts, r.display_name) == ("jr@a.test", "a.test", 4, "Joanne Roy")
