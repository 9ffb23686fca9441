"""All copyright holders in these tests are fictional."""

import textwrap

from tallyhouse.llm import known_licences as known
from tallyhouse.llm import queries
from tallyhouse.llm.licences import find_licences, read_licence_folder
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sorted_rows,
)
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    configured,
    frame,
    get_executed_plan,
    write_files,
)


def test_licence_matching_ignores_formatting_but_not_wording(spark):
    bsd = known.BSD_CONDITIONS + known.BSD_NO_ENDORSEMENT + known.BSD_DISCLAIMER
    bulleted = (
        bsd.replace("1.", " *").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    comment = textwrap.indent(textwrap.fill(known.MIT.upper(), 40), "// ").replace(
        "\n", "\r\n"
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2019 A. Person\n{known.MIT}", ["MIT"], True),
        (f"// © Somebody\r\n{comment}", ["MIT"], True),
        (
            known.MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 2001 Someone\nAll rights reserved.\n{bulleted}",
            ["BSD-3-Clause"],
            True,
        ),
        (known.MIT.replace("is hereby granted", "is not granted"), [], False),
        (known.MIT + "The Software shall be used for good.", [], False),
        ("Prose.\nlicenced under the Apache Licence v2\nMore.", ["Apache-2.0"], False),
        (f"/*{known.MPL_NOTICE}*/\n\nint main();", ["MPL-2.0"], False),
        ("Code.\n# Copyright 2020 X. Released under the MIT License.", ["MIT"], False),
        (
            "SPDX-License-Identifier: ISC\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "ISC"],
            False,
        ),
        ("Prose.\nThis work is licensed under the GNU GPLv2.", ["GPL-2.0"], False),
        ("All rights reserved.\nProse.", [known.ALL_RIGHTS_RESERVED], False),
        ("It was never released under the MIT License.", [], False),
    ]
    docs = documents(spark, [case[0] for case in cases])
    rows = collect_sorted_by_id(find_licences(docs, known.built_in_licences(spark)))
    assert [(row.licences, row.is_licence) for row in rows] == [
        case[1:] for case in cases
    ]
    assert (
        rows[1].canonical_sha256 == rows[2].canonical_sha256 != rows[4].canonical_sha256
    )


def test_detects_multi_paragraph_licence_embedded_in_longer_text(spark):
    def make_source_file(*paragraphs: str) -> str:
        header = "\n\n".join(["Copyright 2020 A. Person", *map(str.strip, paragraphs)])
        return f"/*\n{textwrap.indent(header, ' * ', lambda _: True)}\n */\nint main();"

    grant, condition, disclaimer = known.MIT.split("\n\n")
    bsd = known.BSD_CONDITIONS, known.BSD_NO_ENDORSEMENT, known.BSD_DISCLAIMER
    unwrapped = (
        " ".join(part.split())
        for part in ("Prose.", grant, condition, disclaimer, "More.")
    )
    cases = [
        (make_source_file(known.MIT), ["MIT"]),
        ("\n".join(unwrapped), ["MIT"]),
        (make_source_file(*bsd), ["BSD-3-Clause"]),
        (
            make_source_file(grant, known.MIT, known.MIT, *bsd[::2]),
            ["BSD-2-Clause", "MIT"],
        ),
        (make_source_file(grant, disclaimer), []),
        (make_source_file(grant, disclaimer, condition), []),
        (make_source_file(grant, condition, "Not for commercial use.", disclaimer), []),
        (grant, []),
    ]
    docs = documents(spark, [text for text, _ in cases])
    rows = collect_sorted_by_id(find_licences(docs, known.built_in_licences(spark)))
    assert [row.licences for row in rows] == [licences for _, licences in cases]
    assert not any(row.is_licence for row in rows)


def test_licence_folder_join_uses_no_python_udf_or_broadcast(spark, tmp_path):
    folder = write_files(
        tmp_path, {"Own 1.0+.txt": "Use it\nfreely.", "Twin": "USE IT FREELY"}
    )
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        docs = documents(spark, ["use it, freely!"])
        result = find_licences(docs, read_licence_folder(spark, folder))
        plan = get_executed_plan(result)
    assert result.first().licences == ["Own 1.0+", "Twin"]
    assert "Python" not in plan and "Broadcast" not in plan


def test_edge_case_rows_do_not_match_empty_or_unnamed_licences(spark):
    invalid_licences = [("null", None), ("empty", "..."), (None, "12 34")]
    catalogue = frame(spark, "licence string, text string", invalid_licences)
    rows = find_licences(make_edge_case_documents(spark), catalogue).collect()
    assert [row.licences for row in rows] == [[]] * len(set(make_edge_case_rows()))
    assert find_licences(documents(spark, []), catalogue).collect() == []


def test_licence_findings_match_corpus_notices(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": known.ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        ",".join(
            name
            for line, name in notices.items()
            if line in (doc["text"] or "").split("\n")
        )
        for doc in read_sorted_rows(medium_dir)
    ]
    assert [
        row.licences
        for row in collect_sorted_by_id(queries.licence_findings(spark, medium_dir))
    ] == expected
    assert any(expected)
