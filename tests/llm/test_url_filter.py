import math
import re
from collections import Counter
from itertools import product

import pytest

from holdback.llm.examples.urls import generate_url_examples
from holdback.llm.queries import URL_RULES, url_verdicts
from holdback.llm.segmentation import viterbi
from holdback.llm.url_filter import classify_urls, train_url_model
from tests.compare import collect_records, rows


def parse_and_match_url(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_matches_rules(row: dict, url: str | None) -> None:
    host, path, rule, verdict = parse_and_match_url(url)
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] in ([verdict] if rule else ["allow", "block"])


@pytest.fixture(scope="module")
def model(spark, table):
    return train_url_model(
        generate_url_examples(spark), table([(1, "Middlesex has downloads"), (2, None)])
    )


def test_viterbi_finds_minimum_cost_segmentation():
    costs = {"a": 3.1, "b": 3.3, "ab": 4.7, "ba": 2.9, "aba": 5.3, "bb": 7.9}

    def compute_min_cost(text: str) -> float:
        candidate_costs = (
            cost + compute_min_cost(text[len(w) :])
            for w, cost in costs.items()
            if text.startswith(w)
        )
        return min(candidate_costs, default=0)

    for text in map("".join, product("ab", repeat=6)):
        words = viterbi(text, costs)
        assert "".join(words) == text and sum(map(costs.get, words)) == pytest.approx(
            compute_min_cost(text)
        )
    assert viterbi("abaqzxv", costs) == ["aba", "qzxv"]


def test_naive_bayes_matches_hand_computed_weights(table):
    examples = [
        ("x:///bad-bad", True),
        ("x:///good", False),
        (None, True),
        ("x:///bad", None),
    ]
    trained_model = train_url_model(
        table(examples, "url string, blocked boolean"), table([])
    )
    assert trained_model.weights == pytest.approx(
        {"bad": math.log(9 / 4), "good": math.log(3 / 8)}
    )
    assert trained_model.prior == 0


def test_sample_verdicts_match_rules_and_flag_spam_hosts(spark, sample, sample_rows):
    urls = dict(sample_rows("pages", "page_id", "url"))
    for row in collect_records(url_verdicts(spark, sample)):
        assert_matches_rules(row, urls.pop(row["page_id"]))
        is_spam = bool(re.search("casino|adult|spam|pills|ads-|bets", row["host"]))
        assert (row["block_probability"] >= 0.8) == is_spam
    assert not urls


def test_hostnames_are_segmented_into_whole_words(table, model):
    hosts = ["bestpokerbonus", "middlesexnews", "windowsdownloads", "alphabetbooks"]
    pages_df = table([(f"https://{host}.example/",) for host in hosts], "url string")
    verdicts = {
        " ".join(r["host_words"][:-1]): r["verdict"]
        for r in collect_records(classify_urls(pages_df, model))
    }
    assert verdicts == {
        "best poker bonus": "block",
        "middlesex news": "allow",
        "windows downloads": "allow",
        "alphabet books": "allow",
    }


def test_accuracy_on_held_out_examples(spark, model):
    confusion = rows(
        classify_urls(generate_url_examples(spark, 200, seed=1), model),
        "blocked",
        "verdict",
    )
    assert (
        confusion[True, "block"] + confusion[False, "allow"] >= 0.98 * confusion.total()
    )


def test_handles_edge_case_urls_and_host_skew(table, model, as_if_large):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "a://NET/",
        "a://net",
        "a://internet/",
        "a://net?/",
    ]
    urls += [
        "a://Ü.Example.NET/en/x#y",
        "a://myexample.net/en/",
        "a://org/fr?/",
        "a://x.net:80/",
    ]
    urls += ["?to=a://org/fr/\nb://net/", f"a://{'x' * 20_000}.net/{'y/' * 50_000}"]
    urls += ["https://hot.example.com/de/"] * 200
    pages_df = table(
        [(url, 1, 2) for url in urls], "url string, host_words int, verdict int"
    )
    classified = collect_records(classify_urls(pages_df, model, URL_RULES))
    assert Counter(row["url"] for row in classified) == Counter(urls)
    for row in classified:
        assert_matches_rules(row, row["url"])


def test_handles_empty_input_and_empty_training_set(table, model):
    assert not collect_records(classify_urls(table([], "url string"), model))
    untrained_model = train_url_model(
        table([], "url string, blocked boolean"), table([])
    )
    classified_df = classify_urls(
        table([("https://casino.example/",)], "url string"), untrained_model
    )
    assert rows(classified_df, "verdict") == {("allow",): 1}
