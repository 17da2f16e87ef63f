"""Language identification on small made-up texts."""

from runlens.llm.languages import identify_languages, learn_profiles

TEXTS = {"en": ["The house is near the river and the children play there.", "What did they think about the weather this morning?"],
         "de": ["Das Haus steht am Fluss und die Kinder spielen dort.", "Was dachten sie heute morgen über das Wetter?"],
         "fr": ["La maison est près de la rivière et les enfants y jouent.", "Que pensaient-ils du temps qu'il faisait ce matin ?"]}
UNSEEN = [("en", "They think that the river is there."), ("de", "Die Kinder dachten über den Fluss nach."), ("fr", "Les enfants pensaient à la maison."),
          ("en", "THE CHILDREN AND THE WEATHER. " * 20_000)]


def test_unseen_texts_and_odd_rows(spark):
    known = spark.createDataFrame([(t, n) for n, texts in TEXTS.items() for t in texts] + [(None, "en"), ("Nichts", None), ("123", "xx")], "text string, lang string")
    profiles = learn_profiles(known)
    assert profiles.names == ["de", "en", "fr"]
    odd = [("und", None), ("und", ""), ("und", "12 + 30 = 42 \U0001F600")]
    table = spark.createDataFrame([(n, t, 5.0, "x") for n, t in UNSEEN + odd], "wanted string, text string, score double, lang_pred string")
    rows = identify_languages(table, profiles).collect()
    assert len(rows) == 7 and all(r.lang_pred == r.wanted and 0 <= r.score <= 1 for r in rows)


def test_counts_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame([(t, n) for n, texts in TEXTS.items() for t in texts] * 5, "text string, lang string")
    one, many = learn_profiles(table.coalesce(1)), learn_profiles(table.repartition(7))
    assert (one.grams == many.grams).all() and (one.ranks == many.ranks).all()


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    profiles = learn_profiles(empty)
    assert identify_languages(empty, profiles).count() == 0
    assert identify_languages(spark.createDataFrame([("Hello",)], "text string"), profiles).head().lang_pred == "und"
