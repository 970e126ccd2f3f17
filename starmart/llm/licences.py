"""Licence scan: headers and licence files are compared with templates, and directories pass licences on.

Whole licence files, comments at the top, paragraphs, lines and sentences are weighed term by term (TF-IDF, with
the rarity of terms in all files) and compared by cosine with whole licences and the notices they ask for. A
file without a notice of its own gets the licence of the nearest directory above it that has a
licence file.

Few passages need the comparison. A passage without any of a template's weightiest terms can't reach the cosine,
as all its other terms together are too light; so only passages with such a term are weighed, each distinct
one once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Whole licences; each file is named by its SPDX identifier.
LICENCE_TEXTS = Path(__file__).with_name("licence_texts")
#: Licences of the GNU family: identifier, name, version, and the date below the title.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
#: What these licences ask to be put in files.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
    "You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
#: Other notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
     "See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def templates() -> list[tuple[str, str]]:
    """Licence and text of everything that passages are compared with."""
    found = [(file.stem, file.read_text("utf-8")) for file in sorted(LICENCE_TEXTS.glob("*.txt"))]
    for licence, name, version, date in GNU:
        notice, warranty = (part.format(name=name, version=version) for part in (GNU_NOTICE, GNU_WARRANTY))
        short = f"This work is licensed under the {name}, version {version}."
        found += [(licence, text) for text in (f"{name} Version {version}, {date}", notice, f"{notice} {warranty}", short)]
    return found + NOTICES


def terms(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda t: t != "")


def passages() -> Column:
    """What is compared of a file: the whole text of a licence file, a comment at the top, paragraphs,
    lines, and sentences, which may go over several lines."""
    paragraphs = F.split("text", r"\n[ \t\r]*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?])\s+")))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text"))
    comment = F.when(F.ltrim("text").startswith("/*"), F.substring_index("text", "*/", 1))
    return F.array_distinct(F.concat(F.array(whole, comment), paragraphs, F.split("text", "\n"), sentences))


def notices(files: DataFrame, least: float = 0.8) -> DataFrame:
    """path, licence and score of the best notice in each file with one: its cosine with a template
    is ``least`` or more. Among equal scores the first licence by name counts. Files without path or text
    have none; of files that share a path the best notice counts."""
    spark = files.sparkSession
    texts = files.select("path", "text").where("path IS NOT NULL AND text IS NOT NULL")
    unseen = 1 + F.log(F.lit(texts.count() + 1.0))
    seen = texts.select(F.explode(F.array_distinct(terms("text"))).alias("term")).groupBy("term").count()
    rarity = stored(seen.select("term", (unseen - F.log(F.col("count") + 1.0)).alias("weight")), "term-rarity")

    def weighed(counted: DataFrame) -> DataFrame:
        """Each row's term with its share in the length of the row's passage."""
        valued = counted.join(rarity, "term", "left").withColumn("value", F.col("times") * F.coalesce("weight", unseen))
        return valued.withColumn("part", F.col("value") / F.sqrt(F.sum(F.col("value") ** 2).over(Window.partitionBy("passage"))))

    known = spark.createDataFrame([(i, *row) for i, row in enumerate(templates())], "passage long, licence string, text string")
    counted = known.select("passage", "licence", F.explode(terms("text")).alias("term")).groupBy("passage", "licence", "term").agg(F.count("*").alias("times"))
    known = stored(weighed(counted).select(F.col("passage").alias("template"), "licence", "term", F.col("part").alias("share")), "licence-templates")
    heavier = F.sum(F.col("share") ** 2).over(Window.partitionBy("template").orderBy(F.desc("share"), "term")) - F.col("share") ** 2
    telling = [row.term for row in known.withColumn("heavier", heavier).where(F.col("heavier") <= 1 - least**2 + 1e-9).select("term").distinct().collect()]
    tells = lambda text: F.arrays_overlap(terms(text), F.lit(sorted(telling)))

    parts = texts.where(tells("text")).select("path", F.explode(passages()).alias("text")).where(tells("text"))
    parts = stored(parts.select("path", F.xxhash64("text").alias("passage"), "text"), "licence-passages")
    distinct = parts.groupBy("passage").agg(F.any_value("text").alias("text"))
    counted = distinct.select("passage", F.explode(terms("text")).alias("term")).groupBy("passage", "term").agg(F.count("*").alias("times"))
    # A column of shares for each template: a passage's term stays one row, however many templates have it.
    named = {row.template: row.licence for row in known.select("template", "licence").distinct().collect()}
    shares = known.groupBy("term").pivot("template", sorted(named)).agg(F.sum("share"))
    cosines = weighed(counted).join(F.broadcast(shares), "term").groupBy("passage").agg(*[F.sum(F.col("part") * F.col(f"`{t}`")).alias(f"_{t}") for t in named])
    reached = [F.when(F.col(f"_{t}") >= least, F.struct((-F.round(F.least(f"_{t}", F.lit(1.0)), 6)).alias("order"), F.lit(licence).alias("licence"))) for t, licence in named.items()]
    best = cosines.select("passage", F.array_min(F.array_compact(F.array(*reached))).alias("best")).where("best IS NOT NULL")
    found = parts.select("path", "passage").join(best, "passage").groupBy("path").agg(F.min("best").alias("best"))
    return found.select("path", "best.licence", (-F.col("best.order")).alias("score"))


def licences(files: DataFrame) -> DataFrame:
    """The licence of every file: path, licence, score of the notice, and ``inherited_from``, the
    directory whose licence file the licence comes from, null for a notice of the file itself.
    Files without path keep a row without licence; a file without any licence above it has null; other columns
    are ignored. A directory with several licence files takes the best notice."""
    own = notices(files)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    given = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("best"))
    given = given.select("above", F.col("best.licence").alias("passed"), (-F.col("best.order")).alias("passed_score"))
    folders = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = folders.select("folder", F.explode(F.array_union(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above"))
    nearest = ancestors.join(given, "above").groupBy("folder").agg(F.max_by(F.struct("above", "passed", "passed_score"), F.length("above")).alias("from"))
    rows = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    return rows.select(
        "path",
        F.coalesce("licence", "from.passed").alias("licence"),
        F.coalesce("score", "from.passed_score").alias("score"),
        F.when(F.col("licence").isNull(), F.col("from.above")).alias("inherited_from"),
    )
