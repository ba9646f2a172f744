"""Round trip of a stored table through an in-process (embedded) database."""

import uuid

from bedwatch import schemas as S
from bedwatch.sources import jdbc
from bedwatch.sources import tables as tb


def test_rating_round_trip(spark, sf0001):
    url = f"jdbc:derby:memory:bw{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rating = tb.read_rating(spark, sf0001)
    jdbc.write_table(rating, url, "RATING", mode="overwrite", properties=props)
    # Column names are written quoted, so the database keeps them in lower case.
    back = jdbc.read_table(spark, url, "RATING", partition_column='"id"', partitions=4, properties=props)
    back = back.select(*S.RATING_COLUMNS)
    assert back.count() == rating.count()
    assert back.exceptAll(rating.select(*S.RATING_COLUMNS)).count() == 0
