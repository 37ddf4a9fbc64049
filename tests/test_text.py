from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from spamlane.functions.text import ENGLISH_STOP_WORDS, STOP_WORDS, bigrams, projected_text, tokens, untrimmed_length, without_stop_words
from spamlane.operators import features as X
from spamlane.session import read_table


def one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).collect()[0]["v"]


def test_stop_list_is_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181 and STOP_WORDS[-1] == "-"


def test_tokens_edge_cases(spark):
    assert one(spark, " A  b\tC ", tokens) == ["", "a", "", "b", "c"]
    assert one(spark, "", tokens) == [""]
    assert one(spark, "\n", tokens) == []
    assert one(spark, "a b", tokens) == ["a b"]
    assert one(spark, "x\x0by\x0cz\r", tokens) == ["x", "y", "z"]


def test_projection_trims_spaces_only(spark):
    assert one(spark, " \tab \n ", projected_text) == "\tab \n"
    assert one(spark, None, projected_text) == "nan"
    assert one(spark, None, untrimmed_length) == 3
    assert one(spark, "  ab ", untrimmed_length) == 5


def test_email_fixture_bigrams(spark):
    rows = [
        (0, " Win cash now ", " Claim the free prize today"),
        (1, "meeting", "Agenda - budget  review"),
        (2, None, None),
        (3, "The offer", ""),
    ]
    df = spark.createDataFrame(rows, "msg_id long, subject string, body string")
    df = df.select("msg_id", projected_text("subject").alias("subject"), projected_text("body").alias("body"))
    got = {(r["msg_id"], r["field"]): r["bigrams"] for r in X.bigram_lists(df).collect()}
    assert got[(0, "subject")] == ["win cash"]
    assert got[(0, "body")] == ["claim free", "free prize", "prize today"]
    assert got[(1, "subject")] == []
    assert got[(1, "body")] == ["agenda budget", "budget ", " review"]
    assert got[(2, "subject")] == [] and got[(3, "body")] == []


def test_native_text_rules_match_mllib(spark, sf0001):
    msgs = read_table(spark, sf0001, "messages").select("msg_id", projected_text("body").alias("t"))
    msgs = msgs.filter(~F.col("t").rlike("[İΣ]"))
    ours = msgs.select("msg_id", bigrams(without_stop_words(tokens(F.col("t")))).alias("ours"))
    tok = Tokenizer(inputCol="t", outputCol="tok").transform(msgs.filter(F.trim("t") != ""))
    sw = StopWordsRemover(inputCol="tok", outputCol="sw", stopWords=list(STOP_WORDS), caseSensitive=True).transform(tok)
    ng = NGram(n=2, inputCol="sw", outputCol="ng").transform(sw)
    joined = ng.join(ours, "msg_id").select("ng", "ours").collect()
    assert joined and all(r["ng"] == r["ours"] for r in joined)


def test_only_small_vocabularies_are_broadcast(spark):
    hinted = lambda n: "Hint" in X.vector_side(spark.range(n))._jdf.queryExecution().analyzed().toString()
    assert hinted(1000) and not hinted(300_000)
