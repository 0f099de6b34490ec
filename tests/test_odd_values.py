"""Single values that must not fail or distort a whole report; all rows are made up for the test."""

from meterworks.functions.mask import masked_email


def test_an_address_without_domain_stays_hidden(spark):
    rows = spark.createDataFrame([("john.doe.example.com",), (" Ann@Example.com",), (None,)], "email string")
    assert [r[0] for r in rows.select(masked_email("email")).collect()] == ["j***@", "a***@example.com", None]
