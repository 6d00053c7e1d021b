"""Find license notices and texts in documents, by the share of a template that a window contains.

All of it is DataFrame functions. Words are runs of ASCII letters, digits and underscores in
lower case, a shingle is five words. A template is compared with every window of as many
shingles as it has. A shingle at one place counts in a run of windows: those that reach it and
begin after the same shingle's place before. So the distinct shingles of all windows come from
one running sum over the ends of these runs, and no window is built. Only places that share a
shingle with a template are looked at.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75

#: Short license notices as they stand in documents, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
)

GNU_HEADER = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version. "
    "This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)

#: What the files of a program under a license begin with.
HEADERS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("GPL-2.0-or-later", GNU_HEADER.format(what="program", name="General Public License", version="2")),
    ("GPL-3.0-or-later", GNU_HEADER.format(what="program", name="General Public License", version="3")),
    ("AGPL-3.0-or-later", GNU_HEADER.format(what="program", name="Affero General Public License", version="3")),
    ("LGPL-2.1-or-later", GNU_HEADER.format(what="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0-or-later", GNU_HEADER.format(what="library", name="Lesser General Public License", version="3")),
)


def full_texts() -> tuple[tuple[str, str], ...]:
    """The texts of the common licenses, by SPDX identifier."""
    found = [x for x in files("strainline.llm").joinpath("license_texts").iterdir() if x.name.endswith(".txt")]
    return tuple(sorted((x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in found))


def word_hashes(text: Column) -> Column:
    """A hash of every word, in order."""
    words = F.filter(F.split(F.lower(text), r"\W+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; an empty array for fewer words."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


def belongs_to(p: Column, q: Column) -> Column:
    """Whether passage ``p`` is rather a part or a variant of ``q``, another license's passage.

    Licenses share wording: then the longer text counts if it is twice as long, else the better match.
    """
    shared = F.least(p["begin"] + p["length"], q["begin"] + q["length"]) - F.greatest(p["begin"], q["begin"])
    better = (q["contained"] > p["contained"]) | ((q["contained"] == p["contained"]) & (q["length"] > p["length"]))
    return (p["license"] != q["license"]) & (2 * shared > p["length"]) & ((q["length"] > 2 * p["length"]) | ((2 * q["length"] >= p["length"]) & better))


def notices_found(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, least: float = LEAST_CONTAINED) -> DataFrame:
    """The licenses whose notice, file header or text a document has.

    Returns one row for each document and license: ``doc_id, license, contained`` (the largest
    share of a template's shingles in one window), ``first_word`` (where the first such window
    begins, from 0) and ``windows`` (how many there are). Documents without a notice, null and
    short texts among them, give no row. A notice needs five words. ``notices`` is a fixed list,
    by default all that this module knows, and is sent to all tasks. Other columns are ignored.
    """
    known = [(k, *x) for k, x in enumerate((*NOTICES, *HEADERS, *full_texts()) if notices is None else notices)]
    templates = (
        docs.sparkSession.createDataFrame(known, "template int, license string, notice string")
        .select("template", "license", F.explode(F.array(word_hashes(F.col("notice")))).alias("words"))
        .select("template", "license", F.explode(F.array(shingles(F.col("words")))).alias("all"))
        .select("template", "license", F.size("all").alias("length"), F.explode(F.array_distinct("all")).alias("shingle"), F.size(F.array_distinct("all")).alias("distinct"))
    )
    # explode() of a one-element array computes it once; later steps read the result.
    places = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.explode(F.array(word_hashes(F.col("text")))).alias("words"))
        .select("doc_id", "row", F.posexplode(shingles(F.col("words"))).alias("place", "shingle"))
        .join(F.broadcast(templates), "shingle")
        .repartition("row", "template")
    )
    one = ["doc_id", "row", "template", "license", "length", "distinct"]
    before = F.lag("place", 1, -1).over(Window.partitionBy("row", "template", "shingle").orderBy("place"))
    ends = places.withColumn("after", F.greatest(before, F.col("place") - F.col("length"), F.lit(-1))).select(
        *one, F.explode(F.array(F.struct((F.col("after") + 1).alias("at"), F.lit(1).alias("more")), F.struct((F.col("place") + 1).alias("at"), F.lit(-1).alias("more"))))
    ).select(*one, "col.*")
    in_order = Window.partitionBy("row", "template").orderBy("at")
    runs = (
        ends.groupBy(*one, "at")
        .agg(F.sum("more").alias("more"))
        .select(*one, "at", F.lead("at").over(in_order).alias("end"), (F.sum("more").over(in_order) / F.col("distinct")).alias("contained"))
        .filter(F.col("contained") >= least)
    )
    new = F.when(F.col("at") == F.lag("end").over(in_order), 0).otherwise(1)
    passages = (
        runs.withColumn("new", new)
        .withColumn("passage", F.sum("new").over(in_order))
        .groupBy("doc_id", "row", "template", "license", "length", "passage")
        .agg(F.max("contained").alias("contained"), F.max_by("at", F.struct("contained", -F.col("at"))).alias("begin"), F.min("at").alias("first"), F.sum(F.col("end") - F.col("at")).alias("windows"))
    )
    together = passages.groupBy("doc_id", "row").agg(F.collect_list(F.struct("license", "length", "contained", "begin", "first", "windows")).alias("all"))
    own = F.filter("all", lambda p: ~F.exists("all", lambda q: belongs_to(p, q)))
    return (
        together.select("doc_id", F.explode(own).alias("found"))
        .groupBy("doc_id", F.col("found.license").alias("license"))
        .agg(F.max("found.contained").alias("contained"), F.min("found.first").alias("first_word"), F.sum("found.windows").alias("windows"))
    )
