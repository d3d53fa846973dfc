"""Quality, language and toxicity models, on sentences made up for the tests."""

import random

from pyspark.sql import functions as F

from lakewarden.llm.importance import resample
from lakewarden.llm.language_id import predict, train
from lakewarden.llm.toxicity import DEFAULT_WEIGHT, NEGATIONS, REPORTS, TARGETS, THREATS, Grammar, learn_grammar, toxicity

WORDS = {
    "en": "the house and water with some people that were going over there".split(),
    "de": "das haus und wasser mit einigen menschen die dort hinüber gingen".split(),
    "fr": "la maison et de l'eau avec quelques gens qui allaient là-bas".split(),
}


def sentence(rng, lang, length=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(length))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 60)] + [(900, None, "en"), (901, "the and", None)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(sentence(rng, lang), lang) for lang in list(WORDS) * 10] + [(None, "und"), ("", "und"), ("12 %!", "und"), ("the house " * 300_000, "en")]
    found = spark.createDataFrame(fresh, "text string, want string").select("want", predict(F.col("text"), model).alias("found")).collect()
    assert all(r["want"] == r["found"]["lang_pred"] and 0 <= r["found"]["score"] <= 1 for r in found)


def test_no_training_texts_give_no_language(spark):
    frame = spark.createDataFrame([(1, "hello", None)], "doc_id long, text string, lang string")
    assert frame.select(predict(F.col("text"), train(frame)).alias("x")).first()["x"]["lang_pred"] == "und"


def test_resampling_keeps_good_text_and_rejects_shouting(spark):
    rng = random.Random(2)
    good = [(i, sentence(rng, "en", 80)) for i in range(300)]
    bad = [(i, "!! ".join(sentence(rng, "en", 80).split())) for i in range(300, 360)]
    rows = spark.createDataFrame([(i, text, 0.0) for i, text in good + bad + [(400, None), (401, ""), (0, good[0][1])]], "doc_id long, text string, log_weight double")
    targets = spark.createDataFrame([(i,) for i in range(0, 200)], "doc_id long")
    kept = [r["doc_id"] for r in resample(rows, targets).select("doc_id").collect()]
    assert sorted(kept) == sorted([*range(300), 0, 400, 401])
    assert resample(rows, targets.limit(0)).count() == rows.count()
    assert resample(rows.limit(0), targets).count() == 0


def test_clauses_weigh_insults_by_their_context():
    grammar = Grammar({"idiot": 4.0, "fool$": 3.0}, -2.0)
    score = grammar.clause_score
    assert score("you are an idiot".split()) > score("an idiot".split()) > score("he said an idiot".split()) > score("he is not an idiot".split()) > 0
    assert score("i will kill you".split()) > 0 == score("they kill time".split()[1:])
    assert grammar.score("foolish talk") == grammar.score(None) == grammar.score("") < 0.2
    assert grammar.score("Nice day. You idiot!") > 0.7 > grammar.score("No idiot here.")


def plain_clause_score(words, insults):
    """The rules for a clause, stated word by word."""
    worst, threat = 0.0, False
    for at, word in enumerate(words):
        negated = any(w in NEGATIONS for w in words[max(at - 2, 0) : at])
        reported = any(w in REPORTS for w in words[:at])
        aimed = any(w in TARGETS for w in words[:at])
        worst = max(worst, insults.get(word, 0.0) * (0.25 if negated else 0.5 if reported else 1.25 if aimed else 1.0))
        threat |= word in THREATS and not negated and not reported
    return max(worst, DEFAULT_WEIGHT if threat and any(w in TARGETS for w in words) else 0.0)


def test_composed_rules_equal_the_plain_ones():
    rng = random.Random(6)
    insults = {"idiot": 4.0, "fool": 3.0, "hurt": 2.0}
    grammar = Grammar({f"{word}$": weight for word, weight in insults.items()}, -2.0)
    for _ in range(5000):
        words = rng.choices(["idiot", "fool", "hurt", "kill", "you", "not", "said", "the", "house", "of"], k=rng.randrange(9))
        assert grammar.clause_score(words) == plain_clause_score(words, insults)


def test_a_clause_is_read_as_a_whole():
    grammar = Grammar({"idiot": 4.0}, -2.0)
    filler = "the house of water " * 120
    assert grammar.score(f"I will kill {filler} you") > 0.7 > grammar.score(f"I will kill {filler}. you")
    assert grammar.score(f"She said {filler} idiot") < grammar.score(f"She said. {filler} idiot")


def test_long_words_are_learned(spark):
    rows = [("ein donaudampfschurke geht", 1)] * 2 + [(f"donaudampfschurke {i}", 1) for i in range(9)] + [(f"donaudampfschiff {i}", 0) for i in range(60)]
    grammar = learn_grammar(spark.createDataFrame(rows, "text string, toxic int"))
    assert grammar.weight("donaudampfschurke") > 0 == grammar.weight("donaudampfschiff")
    assert learn_grammar(spark.createDataFrame([], "text string, toxic int")).score("you idiot") > 0.7


def test_insult_stems_are_learned_from_labels(spark):
    rng = random.Random(4)
    clean = [(sentence(rng, "de"), 0) for _ in range(80)]
    toxic = [(f"{sentence(rng, 'de')} zorrak{rng.choice(['en', 'a', 'ig'])} {sentence(rng, 'de')}", 1) for _ in range(20)]
    grammar = learn_grammar(spark.createDataFrame(clean + toxic + [(None, 1), ("x", None)], "text string, toxic int"))
    frame = spark.createDataFrame([("du zorrakum",), ("das haus",), (None,), ("das " * 500_000,)], "text string")
    scores = [r[0] for r in frame.select(toxicity(F.col("text"), grammar)).collect()]
    assert scores[0] >= 0.7 and max(scores[1:]) < 0.5
