"""URL filtering by rules that are indexed by their rarest literal word.

There are two kinds of rules.  A site rule such as ``example.net/en/`` fits its
host and all subdomains where the path starts with the rule's; the longest wins.
A pattern rule such as ``/cart/*/pay.`` fits an address that contains it, `*`
standing for anything and case ignored; it decides where no site rule fits.
Addresses that no rule fits are allowed.

Each rule is filed under the one of its whole words that the fewest addresses
contain.  The words of an address fetch the rules filed under them, and only
those run their regular expression.  Each distinct address is judged once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import store
from velomart.llm.texts import ascii_lower, url_host, url_path


class Rule(NamedTuple):
    verdict: str
    text: str
    is_site: bool

    def regex(self) -> str:
        if self.is_site:
            return r"(?s)^(?:[^/?#]*\.)?" + re.escape(self.text)
        return "(?is)" + ".*".join(map(re.escape, self.text.split("*")))

    def words(self) -> list[str]:
        """Literal words that every fitting address has as whole words."""
        text = ("/" if self.is_site else "*") + self.text + "*"
        found = [m[0].lower() for m in re.finditer(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", text)]
        if not found:
            raise ValueError(f"no whole word to file the rule {self.text!r} under")
        return sorted(set(found))


#: Sites to keep or leave out.
SITE_RULES = (
    Rule("block", "net/", True), Rule("allow", "example.net/en/", True),
    Rule("block", "example.com/de/", True), Rule("allow", "org/fr/", True),
)

#: Addresses that hold forms, sessions and shops instead of text.
PATTERN_RULES = tuple(Rule("block", text, False) for text in (
    "/wp-login.php", "/wp-admin/", "/login?", "/signin?", "/logout?", "/cart/", "/checkout/", "/basket/", "?sessionid=",
    "&sessionid=", "?phpsessid=", "&phpsessid=", "/cgi-bin/*.cgi?", "/print/*?page=", "/calendar/*?month=", "/ads/*/click?",
))


def address_words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def file_rules(addresses: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules with the word that each is filed under, its rarest in all addresses; ties go to the first word."""
    table = addresses.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(n).alias("number"), F.lit(r.verdict).alias("verdict"), F.lit(r.text).alias("rule"),
                 F.lit(r.is_site).alias("is_site"), F.lit(r.regex()).alias("regex"), F.lit(word).alias("word"))
        for n, r in enumerate(rules) for word in r.words()))))
    # The rules come as an argument, so their number does not grow with the addresses.
    counts = (addresses.select(F.explode(address_words("address")).alias("word"))
              .join(F.broadcast(table.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("times")))
    return (table.join(counts, "word", "left").groupBy("number", "verdict", "rule", "is_site", "regex")
            .agg(F.min_by("word", F.struct(F.coalesce("times", F.lit(0)), "word")).alias("word")))


def judge(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and pattern.

    `rule` is the site rule that decided and `pattern` the pattern rule; both are
    null where nothing fits.  Null addresses and those without ``://`` have an
    empty host and path and are allowed.
    """
    rest = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1)
    addresses = store(pages.select("url").where("url is not null").distinct()
                      .select("url", F.concat(url_host(F.col("url")), rest).alias("address")), "addresses")
    filed = F.broadcast(file_rules(addresses, rules))
    fitting = (addresses.select("url", "address", F.explode(address_words("address")).alias("word")).join(filed, "word")
               .where(F.regexp_like("address", F.col("regex"))))
    decided = fitting.groupBy("url").agg(F.max(F.struct("is_site", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return (pages.select("page_id", "url").join(decided, "url", "left")
            .select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern")))
