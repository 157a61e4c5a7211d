"""Test license detection and inheritance on synthetic files."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise, product
from math import hypot, log
from pathlib import Path, PurePosixPath
from random import Random
from textwrap import fill, indent

import pytest
from pyspark.sql.functions import lit

from ladderlens.llm.license_templates import PROPRIETARY, TEMPLATES, LicenseTemplate
from ladderlens.llm.licenses import (
    LICENSE_KEYWORD_PATTERN,
    DECLARATION_PATTERN,
    LICENSE_FILE_PATTERN,
    SPDX_TAG_PATTERN,
    UNRECOGNIZED,
    scan_licenses,
)
from ladderlens.llm.queries import file_licenses
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, prose

MIT = "Released under the MIT Licence."
APACHE = "Licensed under the Apache License, Version 2.0."
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def make_files_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, path string, text string")


def get_license_header(name):
    """Return a license's standard header: its first template longer than one line (120 characters)."""
    return next(
        wording
        for template_name, wording, _ in TEMPLATES
        if template_name == name and len(wording) > 120
    )


def test_detects_every_template_as_header_and_license_file(spark):
    rows = []
    for doc_id, (_, wording, _) in enumerate(TEMPLATES):
        header = fill(
            wording,
            60,
            initial_indent="// ",
            subsequent_indent="// ",
            break_on_hyphens=False,
        )
        rows.append(
            (
                doc_id,
                f"a{doc_id}/main.c",
                f"// (c) Someone. All rights reserved.\n\n{header}\nint x;",
            )
        )
        rows.append(
            (doc_id, f"b{doc_id}/COPYING.md", fill(wording, 50, break_on_hyphens=False))
        )
    expected = [
        (doc_id, name)
        for doc_id, (name, _, _) in enumerate(TEMPLATES)
        for _ in range(2)
    ]
    assert (
        collect_sorted_rows(
            scan_licenses(make_files_df(spark, rows)), "doc_id", "license"
        )
        == expected
    )


def test_matches_full_wrapped_header_in_any_comment_style(spark):
    code = "total = total + step\n" * 300
    filler = fill(prose(Random(3), 2000))
    styles = [
        lambda header: f'"""Copyright Someone. All rights reserved.\n\n{header}\n"""\n{code}',
        lambda header: f"{code}/* {header} */\n{code}",
        lambda header: f"<!--\n{indent(header, '  ')}\n-->\n<p>{filler}</p>",
        lambda header: f"{indent(header, 'REM ')}\n{code}".replace("\n", "\r\n"),
        lambda header: f"{filler}\n{header}\n{filler}",
        lambda header: f"{filler}\n{header}\n{filler}".replace("\n", "\n\n"),
    ]
    names = [
        "MIT",
        "AGPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "GPL-2.0",
        "GPL-3.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ]
    cases = list(enumerate(product(names, styles, (40, 72, 79))))
    rows = [
        (doc_id, None, style(fill(get_license_header(name), width)))
        for doc_id, (name, style, width) in cases
    ]
    scanned_df = scan_licenses(make_files_df(spark, rows)).filter("similarity > 0.7")
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (name, _, _) in cases
    ]


def test_copyright_holder_line_does_not_split_notice(spark):
    holder = "\n\nWibble Wobble Widget Works, Upper Nowhere Research Laboratories\n\n"
    notice = holder.join(
        map(fill, get_license_header("BSD-3-Clause").split("the copyright holder"))
    )
    scanned_df = scan_licenses(
        make_files_df(
            spark, [(0, "a.py", f'"""All rights reserved.\n\n{notice}\n"""\nimport os')]
        )
    )
    assert collect_sorted_rows(scanned_df, "license") == [("BSD-3-Clause",)]


def test_full_notice_takes_precedence_over_unversioned_paragraph(spark):
    notice = get_license_header("GPL-2.0").replace(
        "version. This", "version.\n\nThis"
    ) + (
        " See the GNU General Public License for more details.\n\nYou should have received a copy of the GNU General "
        "Public License along with this package; if not, write to the Free Software Foundation, Inc., 51 Franklin St, "
        "Fifth Floor, Boston, MA 02110-1301 USA. On Wibble systems, the full text can be found in /opt/wobble/legal."
    )
    assert collect_sorted_rows(
        scan_licenses(make_files_df(spark, [(0, "a.txt", notice)])), "license"
    ) == [("GPL-2.0",)]


def test_detects_license_files_with_license_name_suffix(spark):
    filenames = {
        "LICENSE.BSD": True,
        "license.bsd.txt": True,
        "COPYING3": True,
        "license.cc": False,
        "License.java": False,
    }
    rows = [
        (
            0,
            f"{name}/{name}",
            f"All rights reserved.\n\n{fill(get_license_header('BSD-2-Clause'))}",
        )
        for name in filenames
    ]
    rows += [(1, f"{name}/main.c", "") for name in filenames]
    inherited_df = scan_licenses(make_files_df(spark, rows)).filter(
        "origin = 'inherited'"
    )
    expected = sorted(
        (f"{name}/{name}", "BSD-2-Clause")
        for name, is_license_file in filenames.items()
        if is_license_file
    )
    assert collect_sorted_rows(inherited_df, "license_path", "license") == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the licence texts that Debian systems ship",
)
def test_unmodified_license_files_match_in_full_and_are_inherited(spark):
    spdx_ids = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    spdx_ids |= {
        name: name for name in ("LGPL-2.1", "CC0-1.0", "Apache-2.0", "MPL-2.0")
    }
    rows = [
        (0, f"{file}/COPYING", (SYSTEM_LICENSES / file).read_text(encoding="utf-8"))
        for file in spdx_ids
    ]
    rows += [(1, f"{file}/src/main.c", "int x;") for file in spdx_ids]
    scanned_df = scan_licenses(make_files_df(spark, rows)).filter("similarity > 0.95")
    expected = sorted(
        (f"{file}/COPYING", origin, spdx_ids[file])
        for file in spdx_ids
        for origin in ("own", "inherited")
    )
    assert (
        collect_sorted_rows(scanned_df, "license_path", "origin", "license") == expected
    )


def test_files_inherit_from_nearest_license_file(either):
    tree = [
        ("p/LICENSE", MIT, "MIT", "p/LICENSE"),
        ("p/a/b/c/deep.py", "", "MIT", "p/LICENSE"),
        ("/p//./odd.py", None, "MIT", "p/LICENSE"),
        (
            "p/a/own.py",
            f"{prose(Random(1), 50_000)}\n{APACHE}",
            "Apache-2.0",
            "p/a/own.py",
        ),
        (
            "p/a/license.py",
            "She lost her driving license under the sofa.",
            "MIT",
            "p/LICENSE",
        ),
        ("p/lib/LICENSE-A", APACHE, "Apache-2.0", "p/lib/LICENSE-A"),
        ("p/lib/COPYING", "Ask us.", "NOASSERTION", "p/lib/COPYING"),
        ("p/lib/x/y.py", "", "Apache-2.0", "p/lib/LICENSE-A"),
        ("p/library/y.py", "", "MIT", "p/LICENSE"),
        ("p/closed/LICENSE", None, "NOASSERTION", "p/closed/LICENSE"),
        ("p/closed/z.py", "", "NOASSERTION", "p/closed/LICENSE"),
        ("q/z.py", "", None, None),
    ]
    scanned_df = scan_licenses(
        make_files_df(either, [(doc_id, *file[:2]) for doc_id, file in enumerate(tree)])
    )
    origins = [
        source and ("own" if source == path else "inherited")
        for path, _, _, source in tree
    ]
    expected = [
        (doc_id, *file[2:], origins[doc_id]) for doc_id, file in enumerate(tree)
    ]
    assert (
        collect_sorted_rows(scanned_df, "doc_id", "license", "license_path", "origin")
        == expected
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    rng = Random(2)
    texts = [
        " ".join(["license", *rng.choices("abcdefgh", k=rng.randint(3, 30))])
        for _ in range(35)
    ]
    term_counts = [Counter([*text.split(), *pairwise(text.split())]) for text in texts]
    doc_freqs = Counter(term for terms in term_counts[:5] for term in terms)
    vectors = [
        {
            term: (1 + log(n)) * (1 + log(6 / (1 + doc_freqs[term])))
            for term, n in counts.items()
        }
        for counts in term_counts
    ]

    def cosine(left, right):
        return (
            sum(left[term] * right.get(term, 0) for term in left)
            / hypot(*left.values())
            / hypot(*right.values())
        )

    files_df = make_files_df(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    scanned_df = scan_licenses(
        files_df, [LicenseTemplate(str(i), texts[i]) for i in range(5)], threshold=0.2
    )
    for doc_id, name, similarity in collect_sorted_rows(
        scanned_df, "doc_id", "license", "similarity"
    ):
        best_score, best_name = max(
            (cosine(vectors[doc_id], vectors[i]), str(i)) for i in range(5)
        )
        assert (name, similarity) == (
            (best_name, pytest.approx(best_score))
            if best_score >= 0.2
            else (None, None)
        )


def test_declared_license_overrides_inheritance_even_if_unrecognized(spark):
    spdx_cases = {
        name: name for name in ("EPL-2.0", "BUSL-1.1", "SSPL-1.0", "CC-BY-NC-SA-4.0")
    }
    spdx_cases |= dict.fromkeys(
        ["Proprietary", "MIT-0", "MIT AND BUSL-1.1"], UNRECOGNIZED
    )
    notices = {
        f"SPDX-License-Identifier: {expression}": name
        for expression, name in spdx_cases.items()
    }
    notices |= {
        "SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        f"SPDX-License-Identifier: FSL-1.1\n\n{MIT}": UNRECOGNIZED,
        "Licensed under the Business Source License": "BUSL-1.1",
        "Released under the GNU GPL v3": "GPL-3.0",
        "License: LGPLv2.1": "LGPL-2.1",
        "Available under the MPL 2.0": "MPL-2.0",
        "Licensed under the Eclipse Public License, version 2.0": "EPL-2.0",
        "Licensed under the Wibble Public License, version 2.0": UNRECOGNIZED,
        "Licensed under the Apache License, Version 1.1": UNRECOGNIZED,
        "Licensed under CC BY-NC 3.0": UNRECOGNIZED,
        "Released under the EUPL": UNRECOGNIZED,
        "Wibble Works. Proprietary and confidential.": UNRECOGNIZED,
    }
    rows = [
        (doc_id, "a/b.py", f"#!/bin/python\n# {notice}\nimport os")
        for doc_id, notice in enumerate(notices)
    ]
    scanned_df = scan_licenses(
        make_files_df(spark, [*rows, (-1, "LICENSE", MIT)])
    ).filter("doc_id >= 0")
    expected = [(doc_id, name, "own") for doc_id, name in enumerate(notices.values())]
    assert collect_sorted_rows(scanned_df, "doc_id", "license", "origin") == expected


def test_template_ties_break_alphabetically(spark):
    templates = [LicenseTemplate(name, "free for all") for name in ("B", "A", "C")]
    assert collect_sorted_rows(
        scan_licenses(make_files_df(spark, [(0, None, "Free for all!")]), templates),
        "license",
    ) == [("A",)]


def extract_terms(wording):
    normalized = re.sub(
        r"(?<=\d)\.0\b|v(ersion\W*|\.? ?)(?=\d)",
        "",
        wording.lower().replace("licenc", "licens"),
    )
    words = re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", normalized)
    return words, list(pairwise(words))


TERM_DOC_FREQUENCIES = Counter(
    term
    for template in TEMPLATES
    for term in set().union(*extract_terms(template.wording))
)


@cache
def vector_of(wording):
    counts = Counter(term for terms in extract_terms(wording) for term in terms)
    weights = {
        term: (1 + log(n))
        * (1 + log((1 + len(TEMPLATES)) / (1 + TERM_DOC_FREQUENCIES[term])))
        for term, n in counts.items()
    }
    return weights, hypot(*weights.values())


def extract_text_blocks(lines):
    words = [extract_terms(line)[0] for line in ["", *lines]]
    line_bigrams = {
        line_idx: list(pairwise(previous[-1:] + current))
        for line_idx, (previous, current) in enumerate(pairwise(words))
    }
    line_scores = [
        (
            line_idx,
            sum(1 if bigram in TERM_DOC_FREQUENCIES else -1 for bigram in bigrams),
        )
        for line_idx, bigrams in line_bigrams.items()
        if bigrams
    ]
    prefix_sums = [0, *accumulate(score for _, score in line_scores)]
    runs = []
    for i, (line_idx, score) in enumerate(line_scores):
        if not min(prefix_sums[: i + 1]) < prefix_sums[i] < max(prefix_sums[i + 1 :]):
            runs.append([])
        runs[-1] += [line_idx] * (score > 0)
    return ["\n".join(lines[run[0] : run[-1] + 1]) for run in runs if run]


def extract_passages(path, text):
    def get_lines_and_blocks(lines):
        predicates = (
            lambda line: any(map(str.isalnum, line)),
            lambda line: line.startswith("#"),
        )
        return lines + [
            "\n".join(block)
            for predicate in predicates
            for is_match, block in groupby(lines, predicate)
            if is_match
        ]

    notices = [
        passage
        for passage in get_lines_and_blocks(text.split("\n"))
        + extract_text_blocks(text.split("\n"))
        if re.search(LICENSE_KEYWORD_PATTERN, passage)
    ]
    return (
        get_lines_and_blocks(text[:1000].split("\n"))
        + notices
        + [text] * bool(re.search(LICENSE_FILE_PATTERN, path))
    )


def best_match(passage):
    (weights, norm), matches = vector_of(passage), []
    for name, wording, required_phrases in TEMPLATES:
        template_weights, template_norm = vector_of(wording)
        if norm and all(
            weights.keys() >= vector_of(phrase)[0].keys() for phrase in required_phrases
        ):
            weight_pairs = [
                (weights[term], template_weights[term])
                for term in weights.keys() & template_weights.keys()
            ]
            cosine = round(
                sum(left * right for left, right in weight_pairs)
                / norm
                / template_norm,
                9,
            )
            matches += [
                (-cosine, name, round(sum(min(pair) ** 2 for pair in weight_pairs), 6))
            ] * (cosine >= 0.45)
    return min(matches, default=None)


def reference_file_license(path, text):
    if tags := [best_match(tag) for tag in re.findall(SPDX_TAG_PATTERN, text)]:
        return (
            min((-tag[2], tag[1]) for tag in tags)[1]
            if all(tag and tag[0] == -1 for tag in tags)
            else UNRECOGNIZED
        )
    passages = extract_passages(path, text)
    matches = [match for match in map(best_match, passages) if match]
    if non_proprietary := [
        (-overlap, name) for _, name, overlap in matches if name != PROPRIETARY
    ]:
        return min(non_proprietary)[1]
    if any(re.search(DECLARATION_PATTERN, passage) for passage in passages):
        return UNRECOGNIZED
    return (
        PROPRIETARY
        if matches
        else UNRECOGNIZED if re.search(LICENSE_FILE_PATTERN, path) else None
    )


def test_random_file_tree_matches_reference_scan(large, tmp_path):
    rng = Random(4)
    notices = [wording for _, wording, _ in TEMPLATES if len(wording) < 1500]
    notices += [
        "Licensed under the Wibble License",
        "SPDX-License-Identifier: Wibble",
        "All rights reserved.",
    ] * 10

    def make_section():
        if rng.random() < 0.7:
            return rng.choice(
                [fill(prose(rng, rng.randrange(200))), "total = total + step\n" * 5]
            )
        words = [word for word in rng.choice(notices).split() if rng.random() < 0.9]
        return indent(
            fill(" ".join(words), rng.randint(50, 80)), rng.choice(["", "# "])
        )

    tree = {}
    for i in range(150):
        folders = rng.choices("abc", k=rng.randint(1, 4))
        name = "LICENSE" if rng.random() < 0.15 else f"{i}.py"
        tree["/".join([*folders, name])] = rng.choice(["\n", "\n\n"]).join(
            make_section() for _ in range(3)
        )
    own_licenses = {
        path: reference_file_license(path, text) for path, text in tree.items()
    }
    expected = []
    for path in sorted(tree):
        sources = [
            path,
            *(str(folder / "LICENSE") for folder in PurePosixPath(path).parents),
        ]
        source = next(filter(own_licenses.get, sources), None)
        expected.append((path, own_licenses.get(source), source))

    make_files_df(large, [(0, *file) for file in tree.items()]).write.parquet(
        str(tmp_path / "files.parquet")
    )
    assert (
        collect_sorted_rows(
            file_licenses(large, str(tmp_path)), "path", "license", "license_path"
        )
        == expected
    )
    assert len({name for _, name, _ in expected}) > 15


def test_handles_edge_cases_extra_columns_and_empty_input(spark):
    rows = (
        [(doc_id, "same.txt", text) for doc_id, text in make_edge_case_rows()]
        + [(0, "LICENSE", MIT)] * 2
        + [(1, None, "")]
    )
    files_df = make_files_df(spark, rows).withColumns(
        {name: lit(1) for name in ("license", "folder", "passages", "own")}
    )
    assert collect_sorted_rows(scan_licenses(files_df), "license") == [(None,)] + [
        ("MIT",)
    ] * (len(rows) - 1)
    assert not collect_sorted_rows(scan_licenses(make_files_df(spark, [])))
