"""Allow or block URLs using manual site rules and association rules mined from labelled pages.

FP-growth finds the itemsets of URL tokens that frequently co-occur with a verdict. Itemsets with
enough support, confidence and confidence gain over their subsets become rules. An inverted index
keys each rule by its rarest token, so a URL is compared only with candidate rules, and URLs with
identical tokens are deduplicated before matching.

FP-growth enumerates every subset of a frequent basket, which is exponential in the number of
tokens. Itemsets that occur in long URLs are therefore mined with a level-wise (Apriori-style)
search, which prunes candidates that cannot yield a rule. Together, the two methods find every rule.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import get_shuffle_partitions, unique_column_name
from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join, lookup
from starloom.session import configure, materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to the next `/`, `?` or `#`, or ""."""
    return F.translate(_extract_url_part(url, 1), _ALPHABET.upper(), _ALPHABET)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next `?` or `#`; "" if there is no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the sorted, distinct words of a URL, prefixed with `host:`, `path:` or `query:`."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    all_tokens = F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return F.sort_array(F.array_distinct(all_tokens))


def mine_url_rules(
    examples_df: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
    min_gain: float = 0.02,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules from all rows of `url` and boolean `blocked`, ignoring null labels.

    Each rule has `tokens`, a `verdict`, its `support` and `confidence` over the examples, and an
    `index_token` used as its lookup key. A rule must correctly classify at least a `min_support`
    fraction and at least `min_count` of the examples, reach `min_confidence`, and exceed the
    confidence of every rule with one token fewer by at least `min_gain`.

    URLs with more than `basket_tokens` frequent tokens count as long and are mined level-wise. This
    threshold does not affect the result.
    """
    if min_gain <= 0:
        raise ValueError("a rule must gain something over its parts")
    spark = configure(examples_df.sparkSession)

    def build_rules() -> DataFrame:
        url_counts_df = materialize(
            examples_df.filter(F.col("blocked").isNotNull())
            .groupBy(url_tokens(F.col("url")).alias("url_tokens"))
            .agg(F.count("*").alias("examples"), F.count_if("blocked").alias("blocked"))
        )
        num_examples = url_counts_df.agg(F.sum("examples")).first()[0] or 0
        min_hits = max(min_count, ceil(Fraction(str(min_support)) * num_examples), 1)
        exploded_df = url_counts_df.withColumn("token", F.explode("url_tokens"))
        token_counts_df = materialize(
            _aggregate_counts(exploded_df, "token").filter(_meets_min_count(min_hits))
        )
        baskets_df = materialize(
            _drop_rare_tokens(exploded_df, token_counts_df).withColumn(
                "is_long", F.size("url_tokens") > basket_tokens
            )
        )
        itemsets_df = _count_frequent_itemsets(
            baskets_df.filter("NOT is_long"), min_hits
        )
        if not (long_urls_df := baskets_df.filter("is_long")).isEmpty():
            undercounted_df = _match_rules(
                long_urls_df,
                _with_index_token(
                    itemsets_df.select("tokens").distinct(), token_counts_df
                ),
            )
            itemsets_df = anti_join(itemsets_df, undercounted_df, "tokens")
            itemsets_df = materialize(
                itemsets_df.unionByName(
                    _count_long_url_itemsets(baskets_df, token_counts_df, min_hits)
                )
            )
        rules_df = _select_informative_rules(itemsets_df, min_confidence, min_gain)
        support = (F.col("hits") / max(num_examples, 1)).alias("support")
        return _with_index_token(
            rules_df.select("tokens", "verdict", support, "confidence"), token_counts_df
        )

    return materialize_result(spark, build_rules)


def filter_urls(
    pages_df: DataFrame, mined_rules_df: DataFrame, site_rules: Mapping[str, str]
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and its `confidence` for each `url`.

    `site_rules` maps patterns such as `example.org/es/` to verdicts. A pattern matches URLs on its
    host or any subdomain whose path starts with the pattern's path. The longest match is returned
    as `rule` and determines the verdict. Otherwise the matching mined rule with the highest
    confidence applies, with ties broken by higher support and then in favour of blocking.

    Unmatched URLs are allowed, as are nulls and URLs without `://`, which get an empty host and
    path. Rows are evaluated independently and are not deduplicated.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in site_rules.items()
    ):
        raise ValueError(
            "a site rule is a host and a path, with the verdict allow or block"
        )
    configure(pages_df.sparkSession)
    join_key = unique_column_name(pages_df, "url_tokens")
    best_rule_col = unique_column_name(pages_df, "best")
    tokenized_df = pages_df.withColumn(join_key, url_tokens(F.col("url")))
    best_rules_df = (
        _match_rules(
            tokenized_df.select(F.col(join_key).alias("url_tokens")).distinct(),
            mined_rules_df,
        )
        .groupBy(F.col("url_tokens").alias(join_key))
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
                best_rule_col
            )
        )
    )
    site_conditions = [
        (rule, _matches_site_rule(rule))
        for rule in sorted(site_rules, key=lambda r: (-len(r), r))
    ]
    site_verdicts = [
        F.when(condition, site_rules[rule]) for rule, condition in site_conditions
    ]
    output_cols = {
        "rule": F.coalesce(
            *(F.when(condition, rule) for rule, condition in site_conditions),
            F.lit(None).cast("string"),
        ),
        "verdict": F.coalesce(
            *site_verdicts, F.col(best_rule_col)["verdict"], F.lit(ALLOW)
        ),
        "mined_rule": F.array_join(F.col(best_rule_col)["tokens"], " "),
        "confidence": F.col(best_rule_col)["confidence"],
    }
    return (
        lookup(tokenized_df, best_rules_df, join_key)
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumns(output_cols)
        .drop(join_key, best_rule_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _matches_site_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
    return host_matches & F.col("path").startswith(slash + path)


def _aggregate_counts(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("examples", "blocked"))
    return df.groupBy(key).agg(*sums, *extra_aggs)


def _meets_min_count(min_hits: int) -> Column:
    return F.expr("greatest(blocked, examples - blocked)") >= min_hits


def _explode_verdicts(df: DataFrame) -> DataFrame:
    """Unpivot to one row per `verdict`, where `hits` counts the examples with that verdict."""
    stack_expr = f"stack(2, '{BLOCK}', blocked, '{ALLOW}', examples - blocked) AS (verdict, hits)"
    return df.selectExpr("*", stack_expr)


def _drop_rare_tokens(exploded_df: DataFrame, token_counts_df: DataFrame) -> DataFrame:
    """Drop infrequent tokens and sum the counts of URLs that have the same remaining tokens."""
    filtered_df = (
        exploded_df.join(token_counts_df, "token", "left_semi")
        .groupBy("url_tokens", "examples", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("frequent"))
    )
    return _aggregate_counts(filtered_df, "frequent").withColumnRenamed(
        "frequent", "url_tokens"
    )


def _count_frequent_itemsets(baskets_df: DataFrame, min_hits: int) -> DataFrame:
    """Find frequent (`tokens`, `verdict`) pairs with FP-growth and count `hits` and `examples`."""
    transactions_df = materialize(
        _explode_verdicts(baskets_df)
        .filter("hits > 0")
        .selectExpr("array_append(url_tokens, verdict) AS items", "hits")
        # FP-growth has no sample weights, so replicate rows. Split large counts first to avoid skew.
        .selectExpr("items", "hits", "explode(sequence(0L, hits - 1, 10000L)) AS first")
        .repartition(get_shuffle_partitions(baskets_df.sparkSession), "items", "first")
        .selectExpr("items", "explode(sequence(first, least(first + 10000, hits) - 1))")
        .select("items")
    )
    fp_growth = FPGrowth(
        minSupport=(min_hits - 0.5) / max(transactions_df.count(), min_hits),
        numPartitions=get_shuffle_partitions(baskets_df.sparkSession),
    )
    verdicts = F.lit([ALLOW, BLOCK])
    itemsets_df = materialize(
        fp_growth.fit(transactions_df)
        .freqItemsets.select(
            F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
            F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
            F.col("freq").alias("hits"),
        )
        .filter((F.size("tokens") > 0) & (F.col("hits") >= min_hits))
    )
    totals_df = itemsets_df.filter("verdict IS NULL").selectExpr(
        "tokens", "hits AS examples"
    )
    return itemsets_df.filter("verdict IS NOT NULL").join(totals_df, "tokens")


def _count_long_url_itemsets(
    baskets_df: DataFrame, token_counts_df: DataFrame, min_hits: int
) -> DataFrame:
    """Like `_count_frequent_itemsets`, for itemsets found in long URLs, counted over all baskets.

    An itemset is not extended if all its examples have the same label, and is pruned if it covers
    the same examples as one of its subsets. In both cases, no superset could gain confidence.
    """

    def count_frequent(occurrences_df: DataFrame) -> DataFrame:
        totals_df = _aggregate_counts(
            occurrences_df, "tokens", F.bool_or("is_long").alias("is_long")
        )
        return totals_df.filter(F.col("is_long") & _meets_min_count(min_hits)).drop(
            "is_long"
        )

    singletons_df = baskets_df.selectExpr(
        "*", "explode(transform(url_tokens, t -> array(t))) AS tokens"
    )
    levels = [materialize(count_frequent(singletons_df))]
    while not (
        impure_df := levels[-1].filter("blocked BETWEEN 1 AND examples - 1")
    ).isEmpty():
        candidates_df = (
            _match_rules(
                baskets_df,
                _with_index_token(impure_df.select("tokens"), token_counts_df),
            )
            .selectExpr(
                "*", "explode(filter(url_tokens, t -> t > array_max(tokens))) AS token"
            )
            .withColumn("tokens", F.expr("array_append(tokens, token)"))
        )
        subset_counts_df = (
            _explode_subsets(count_frequent(candidates_df))
            .join(
                impure_df.selectExpr("tokens AS part", "examples AS part_examples"),
                "part",
            )
            .filter("examples < part_examples")
            .groupBy("tokens", "examples", "blocked")
            .count()
        )
        levels.append(
            materialize(subset_counts_df.filter("count = size(tokens)").drop("count"))
        )
    itemsets_df = _explode_verdicts(union_all(levels)).filter(F.col("hits") >= min_hits)
    return itemsets_df.select("tokens", "verdict", "hits", "examples")


def _explode_subsets(itemsets_df: DataFrame) -> DataFrame:
    """Explode to one row per `part`, a subset of `tokens` with one token removed."""
    return itemsets_df.selectExpr(
        "*", "explode(transform(tokens, t -> array_remove(tokens, t))) AS part"
    )


def _select_informative_rules(
    itemsets_df: DataFrame, min_confidence: float, min_gain: float
) -> DataFrame:
    """Keep confident rules that improve on all immediate subsets; a pruned one has confidence 1."""
    rules_df = itemsets_df.selectExpr(
        "tokens", "verdict", "hits", "hits / examples AS confidence"
    )
    subrules_df = rules_df.selectExpr(
        "tokens AS part", "verdict", "confidence AS simpler"
    )
    return (
        _explode_subsets(rules_df.filter(F.col("confidence") >= min_confidence))
        .join(subrules_df, ["part", "verdict"], "left")
        .groupBy(*rules_df.columns)
        .agg(F.expr("max(IF(size(part) = 0, 0, coalesce(simpler, 1))) AS simpler"))
        .filter(F.col("confidence") - F.col("simpler") >= min_gain)
    )


def _with_index_token(rules_df: DataFrame, token_counts_df: DataFrame) -> DataFrame:
    """Add the rarest of each rule's `tokens` as `index_token`. Input rows must be distinct."""
    return (
        rules_df.withColumn("token", F.explode("tokens"))
        .join(token_counts_df, "token")
        .groupBy(*rules_df.columns)
        .agg(F.min_by("token", F.struct("examples", "token")).alias("index_token"))
    )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each URL to every rule whose `tokens` are a subset of its `url_tokens`."""
    exploded_df = urls_df.withColumn("index_token", F.explode("url_tokens"))
    return exploded_df.join(rules_df, "index_token").filter(
        F.size(F.array_except("tokens", "url_tokens")) == 0
    )
