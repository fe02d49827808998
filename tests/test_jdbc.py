import os

from logmend.operators import entities
from logmend.plans import pairing, tables
from logmend.sources.targets import JdbcTables
from tests.helpers import rows_of

DERBY = "jdbc:derby:memory:logmend_tables;create=true"


def test_jdbc_load_is_insert_if_absent_and_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    store = JdbcTables(spark, DERBY, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                       table_names={"transaction": "tx_table"})
    projection = pairing.log_projection(spark, data_dir)
    for target in entities.TARGETS:
        store.create(target, tables.prior_table(spark, data_dir, target))
        rows = entities.rows_of(projection, target)
        store.load(target, rows)
        once = rows_of(store.read(target))
        store.load(target, rows)
        assert rows_of(store.read(target)) == once
        assert once == rows_of(tables.final_table(spark, data_dir, target))


def test_small_load_asks_the_database_for_its_keys_only(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.01")
    store = JdbcTables(spark, DERBY, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                       table_names={"transaction": "tx_lookup"})
    prior = tables.prior_table(spark, data_dir, entities.TRANSACTION)
    store.create(entities.TRANSACTION, prior)
    first, *others = prior.orderBy("acct_no", "tx_seq").limit(5).collect()
    new = {**first.asDict(), "acct_no": "it's new"}
    rows = spark.createDataFrame([(1, *first), (2, *new.values()), (3, *new.values())], f"seq long, {entities.TRANSACTION.ddl}")
    held = store.existing_keys(entities.TRANSACTION, rows)
    assert [tuple(r) for r in held.collect()] == [(first.acct_no, first.tx_seq)]
    held.explain()
    plan = capsys.readouterr().out
    assert "*In(acct_no" in plan and "*EqualTo(tx_seq" in plan
    store.load(entities.TRANSACTION, rows)
    assert rows_of(store.read(entities.TRANSACTION)) == rows_of(prior) + rows_of(rows.where("seq = 2").drop("seq"))
    assert store.existing_keys(entities.TRANSACTION, rows.limit(0)).count() == 0


def test_bucketed_parquet_store_loads_the_same_rows(spark, data_root, tmp_path):
    from logmend.sources.targets import ParquetTables
    data_dir = os.path.join(data_root, "sf0.01")
    projection = pairing.log_projection(spark, data_dir)
    store = ParquetTables(spark, str(tmp_path / "bucketed"), buckets=8)
    for target in entities.TARGETS:
        store.create(target, tables.prior_table(spark, data_dir, target))
        rows = entities.rows_of(projection, target)
        store.load(target, rows)
        store.load(target, rows)
        assert rows_of(store.read(target)) == rows_of(tables.final_table(spark, data_dir, target))
