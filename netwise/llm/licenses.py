"""License scan by canonical digests.

A text is brought to a canonical form (case, punctuation, white space and
copyright lines do not matter, equivalent spellings become one) and its
digest is looked up among the digests of known license texts and notices.
Only entire texts match, so a mention of a license in running text is not a
find. All work is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netwise.llm.common import read, row_mark, text_or_empty

# Names under which notices refer to each license, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License, Version 2.0 (the \"License\")", "Apache 2.0", "Apache-2.0", "Apache 2.0 License"),
    "MIT": ("MIT License", "MIT", "terms of the MIT License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause", "New BSD License"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, Version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, Version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, Version 3", "AGPLv3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
# A notice is one of these openings followed by a license's name.
OPENINGS = (
    "", "Licensed under the", "Released under the", "Distributed under the", "Available under the",
    "This work is licensed under the", "This file is licensed under the", "SPDX-License-Identifier:",
)
# Texts of licenses short enough to be quoted whole.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        "IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
}
# Digests of the canonical form of longer texts as they are published, with and without their title.
DIGESTS = {
    "Apache-2.0": (
        "96525d0be85514b8337c5ea02b7fb51afbf0d31b57829c862598295976879997",
        "764cb9d1bf1d116c6cee983bcda6199ca0832e8a524baa773ac6c9864cae217f",
        "ea222eb105ab12fe5b00dd718c992d8250e08b865ad6bd64b910213d7049707d",
        "6d8ce5e6d84455e2b39c68860f3bf331d746a7298efbeebd5550add8dbb3ec6f",
        "cadbb289eb4802073c319ed00a1841c71c9a4dfff8346ac26774238de2737f0f",
        "0ed621c59428ec31cb0aba360238c3f245d564f097c18a2fd174176198ee8881",
        "1e38c585cf8a6ad8261152fd46b20ae1b42d65446fdad24b455aa5427aa4ed85",
        "e5b53e300db19af003d43a56c1bbfc8c134fe0f8c2c7e8df8a6f1a114f4d8b41",
        "0ca4e0f74b1dd088af85a91c0598aff3fe90821babd3bea51de3452ca67e4bb5",
        "27c53e694d5b01e136c629add610c945eaeb1f7ab50026d3b6644035ea012497",
        "79dc781f9a4631e30ee2be841e76535e92dddd98076cfbc17f8db41113a9074d",
        "d148691b66bd617316fbe2be80e5b1233b9cfad522c2d57ff11bd0e9f6f385e1",
        "1db3012cf7f467947a07df521d3ec6a9b8b43f04c28863c0a10a68b7f3c0620f",
        "0f964ee49c245e300a50a64c4f8d8e0571cf957f0a8ae5d732185f345d31b97b",
        "11f9cca811f921f0d2fc38a89e47b3264d0330a9ce1b4377040f33d1f6d56365",
    ),
    "ISC": (
        "43ca1ed6184fd510922d52e9b43a391a4e6163002f40406ba10cd766347afa72",
        "9526b31cb6b684c9cc6217b0ca6b4655df058e8fbea65f37b17190c8967a599f",
    ),
    "BSD-2-Clause": (
        "a0e019da3d61fa5afbfcd04a2bdee27258bd9188309b8fe21448c55bdec56115",
        "8c49f92f8e4690e97817b49b8f733cf5ab5b71a337d08115238cb4111b8d9f96",
    ),
    "BSD-3-Clause": (
        "06cd572e25a68ef2df43013e8e6089c07501ae2ba93ed0c0d9472847faafe122",
        "7a7c6decfbaac1952f9ef143fa408d225ee05b42ea782cdd29423f15bb3ddbb7",
        "91856bcd4fce6e47555c8bf08b61709611b7fd2d4277a6f905d761ee37648fa9",
        "ce902cdfb70e19f66d0a76e3014ae340869846aefea0c08108553f565e4f073b",
        "23a133d28831a380f5e3ef0d0d7cb71b7dfc07b4347063b0d31c6e01ae29953f",
        "be5abdca0af465d78798c00e2176c1ec3b1bd4a3d5b5150508075a49d0f5faf9",
    ),
    "MPL-2.0": (
        "9a5ef9f4cd5e7e7de7c5108334823c917936e18ced5476ce116b05bb4af4594b",
        "6db2aacf5e1929aea7d67843364054b45dd4bde54f4c900478da7edc1d47e04c",
    ),
    "GPL-2.0": (
        "5f8a16bb914e6b53372e3e9c7a188e4a7cd104ead2e71453f34b288449ee5877",
        "fe7ddd9a3c834a800c740cc0df5b42afc3544fdde05f3bd9dbaa87b13cfb2c10",
    ),
    "GPL-3.0": (
        "7973acf47bf7d82350405f23f88ca738f6ebda27d23cd9e7306fe4184f4dcb73",
        "a6c56573a1a011596d16ca38a677743dfffda37e92c3f99221d420b8359d0ba6",
        "27d5d90ece8bc2582dbaec58a3a8e2d5acb829eed5f4d8cd008191e237f8d6ad",
        "8e83459d2c376b9a68bd731cb834be965f9b4ba6a7e9245f32f9c43882aef363",
        "990a82175db95e3aeb43e2b43a33f115f5d135da3675199b83e9a13be4322933",
        "39ef5d74f4d2dd98cb466aea1dcb5b2afd8d9480abead2430fc04ce7b6906f84",
    ),
    "LGPL-2.1": (
        "71a1954046cfb5b45e48eedc07e0213c00dfef617fd554ef62173ddd420d5ea0",
        "5a2e21272e82077832622c8bd9b068a963828d060957dbb151ba31b2ac1fa267",
    ),
    "LGPL-3.0": (
        "6c2da4828e72c538797bdcd633627853887007af1e318c8c3031f5e2e2cf1aaa",
        "d2ec1f958a2d0625cda90b4d609246ba5345c246e8589daaf79475670379766e",
    ),
    "CC0-1.0": (
        "e35fd10c04f53c7af9d185e6a88c12f38d71d9f2c15875cba8e0b2d8bdafb3ca",
        "85aaf10e387e4bb8dbd5bfece61df06fa351613e06030a1336e56f68447df19d",
    ),
}
# Words that mean the same in a license, after lower-casing.
SPELLINGS = {"licence": "license", "version": "v", "sublicence": "sublicense", "noncommercial": "non commercial", "sharealike": "share alike"}

# A line that names a year or a holder, not one of running text that happens to start with the word.
COPYRIGHT = (
    r"^((c |copyright( c)? )?(\d{4} .*|all rights reserved)|copyright c .*|copyright (?!("
    r"and|or|in|is|on|to|as|holders?|interest|laws?|license|notices?|owners?|permission|resulting|rights?|statement|treaty)\b).*)$"
)


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical form, without empty lines and copyright lines."""
    safe = F.lower(text)
    for word, same in SPELLINGS.items():
        safe = F.replace(safe, F.lit(word), F.lit(same))
    safe = F.regexp_replace(F.regexp_replace(safe, r"\b(the|v)\b", " "), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.transform(F.split(safe, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(COPYRIGHT))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of known license texts and notices: digest, license. A fixed table of a few hundred rows."""
    texts = [(spdx, f"{opening} {name}") for spdx, names in NAMES.items() for name in names for opening in OPENINGS]
    texts += [(spdx, f"{title} {text}") for spdx, text in TEXTS.items() for title in ("", f"{spdx} License", f"{spdx} License ({spdx})")]
    rows = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(s).alias("license"), F.lit(t).alias("text")) for s, t in texts])).alias("r"))
    line = F.array_join(canonical_lines(F.col("r.text")), " ")
    longer = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("digest"), F.lit(s).alias("license")) for s, digests in DIGESTS.items() for d in digests
    ])).alias("r")).select("r.*")
    return rows.select(digest(line).alias("digest"), F.col("r.license").alias("license")).union(longer).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up documents (doc_id, text) among ``known`` (digest, license).

    Two kinds of entire text are looked up: the document's, and that of each
    of its lines, where files carry their notice. Returns per document
    doc_id, license (of the whole text, null if unknown), notices (licenses
    named by a line, sorted) and n_notices (lines that matched). Null and
    empty texts match nothing. Repeated rows give one result.
    """
    lines = docs.select("doc_id", row_mark().alias("mark"), canonical_lines(text_or_empty()).alias("lines"))
    looked_up = F.array_append(
        F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), digest(x).alias("digest"))),
        F.struct(F.lit(True).alias("whole"), digest(F.array_join("lines", " ")).alias("digest")),
    )
    found = (
        lines.select("doc_id", "mark", F.explode(looked_up).alias("x"))
        .join(F.broadcast(known), F.col("x.digest") == F.col("digest"), "left")
        .where("license is not null or x.whole")
    )
    return found.groupBy("doc_id", "mark").agg(
        F.max(F.when(F.col("x.whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("x.whole"), F.col("license")))).alias("notices"),
        F.count_if(~F.col("x.whole")).alias("n_notices"),
    ).drop("mark")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses of all documents: of the whole text, and of notices on lines of their own."""
    return scan_licenses(read(spark, source_dir, "documents").select("doc_id", "text"), known_licenses(spark))
