"""Allow and block rules for web pages, extended to the pages' other addresses.

A page that no rule names may be the same page as one that a rule blocks: redirects and
canonical links say so. Pages and their link targets are nodes of a graph, and a decision
holds for the whole connected component. An explicit allow takes precedence over a block,
both for its own page and for what is connected to it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Covers a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, in lower case; empty without ``://``."""
    at = F.instr(url, "://")
    host = F.regexp_extract(F.substring(url, at + 3, F.length(url)), "^[^/?#]*", 0)
    return F.coalesce(F.when(at > 0, F.translate(host, UPPER, LOWER)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.substring(url, at + 3 + F.length(host_of(url)), F.length(url))
    return F.coalesce(F.when(at > 0, F.regexp_extract(rest, "^[^?#]*", 0)), F.lit(""))


def address(url: Column) -> Column:
    """A node's name: the URL without scheme and fragment; null unless the URL is absolute."""
    rest = F.substring(url, F.instr(url, "://") + 3 + F.length(host_of(url)), F.length(url))
    return F.when(F.instr(url, "://") > 0, F.concat(host_of(url), F.regexp_extract(rest, "^[^#]*", 0)))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def decoded(text: Column) -> Column:
    """The text with numeric character references and those of markup characters replaced, each once."""
    def after_ampersand(part: Column) -> Column:
        code = F.coalesce(F.nullif(F.regexp_extract(part, "^#[xX]([0-9a-fA-F]{1,6});", 1), F.lit("")),
                          F.conv(F.nullif(F.regexp_extract(part, "^#([0-9]{1,7});", 1), F.lit("")), 10, 16))
        number = F.conv(code, 16, 10).cast("int")
        known = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        rest = F.regexp_replace(part, "^[^;]*;", "")
        new = F.when(known, F.concat(F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"), rest))
        for name, character in {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}.items():
            new = new.when(part.startswith(f"{name};"), F.concat(F.lit(character), rest))
        return new.otherwise(F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), after_ampersand), ""))


def resolved(target: Column, url: Column) -> Column:
    """The absolute URL that a link on the page at ``url`` leads to."""
    root = F.regexp_extract(url, "^[^/?#]*://[^/?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(url), "^.*/", 0), F.lit("")), F.lit("/"))
    full = F.when(target.startswith("/"), target).otherwise(F.concat(folder, target))
    path = F.regexp_extract(full, "^[^?#]*", 0)
    # A last "." or ".." names a folder.
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step)))
    return (F.when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("?"), F.concat(F.regexp_extract(url, "^[^?#]*", 0), target))
            .when(target.startswith("#"), url)
            .otherwise(F.concat(root, F.lit("/"), F.array_join(walked, "/"), F.substring(full, F.length(path) + 1, F.length(full)))))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each page to where it redirects and to its canonical address."""
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    canonical = F.regexp_extract(tag(r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    target = F.explode(F.array(canonical, refresh))
    found = pages.filter(F.lower("html").rlike("canonical|refresh")).select("url", target.alias("target")).filter("target != ''")
    whole = resolved(F.col("target"), F.col("url"))
    return (found.withColumn("target", decoded(F.col("target"))).select(address(F.col("url")).alias("a"), address(whole).alias("b"))
            .filter("a is not null and b is not null"))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Host, path, longest fitting rule and verdict for the ``url`` of every page.

    ``redirects`` (``source``, ``target``) adds those that a crawler has followed. A rule
    decides its own pages. Others follow their component, where any allowed address wins over
    blocked ones, and are allowed if nothing decides. Each row is judged on its own; null urls are allowed.
    """
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("source")), address(F.col("target"))))
    groups = connected_components(edges)
    url = F.concat(F.lit("http://"), "node")
    ruled = groups.withColumn("own", longest_rule(host_of(url), path_of(url), rules)[1])
    decided = (ruled.groupBy("component").agg(F.min("own").alias("shared")).filter("shared is not null")  # "allow" sorts first
               .join(groups, "component").select("node", "shared"))
    located = pages.select("page_id", address(F.col("url")).alias("address"), host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return (located.join(decided, F.col("address") == F.col("node"), "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "shared", F.lit("allow")).alias("verdict")))
