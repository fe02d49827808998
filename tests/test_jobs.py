from logmend.operators import entities
from logmend.plans import jobs
from logmend.sources.targets import ParquetTables


def test_producer_then_consumer(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # Made-up log lines: a customer, an account with its link, a transaction
    # with its detail, a keyless line and a half-written last line.
    (logs / "app-1.log").write_bytes("\n".join([
        "고객,1000000001,x,Kim,Lee", "계좌,1101000000001,x,1000000001,세이프박스",
        "거래내역,1101000000001,7,2026-03-02 10:00:00,ATM,5000", "HEARTBEAT",
        "고객상세,1000000001,x,F,일반", "연결계좌,1101000000001,x,3021000000001",
        "상세거래내역,1101000000001,7,x,Han", "고객,100000"]).encode())
    ckpt = str(tmp_path / "ckpt")
    q = jobs.producer_job(spark, str(logs), ckpt, topic_folder=str(tmp_path / "topic"),
                          trigger={"availableNow": True})
    q.awaitTermination()
    store = ParquetTables(spark, str(tmp_path / "tables"))
    empty = {t.name: spark.createDataFrame([], t.ddl) for t in entities.TARGETS}
    for t in entities.TARGETS:
        store.create(t, empty[t.name])
    q = jobs.consumer_job(spark, str(tmp_path / "cons"), store,
                          topic_folder=str(tmp_path / "topic" / "records"),
                          trigger={"availableNow": True})
    q.awaitTermination()
    got = {t.name: [tuple(r) for r in store.read(t).collect()] for t in entities.TARGETS}
    assert got["customer"] == [("1000000001", "Kim", "Lee", "F", "일반")]
    assert got["account"] == [("1101000000001", "1000000001", "세이프박스", "3021000000001")]
    assert len(got["transaction"]) == 1 and got["transaction"][0][5] == "Han"
