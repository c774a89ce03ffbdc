import pyarrow as pa

from dimforge.llm.licence_texts import NOTICES
from dimforge.llm.licences import NoticeIndex, bands, find_notices, scan_licences

MIT = dict(NOTICES[-3:])["MIT"]


def test_band_settings_reach_the_wanted_probability():
    similarity = 0.8 / 1.2
    assert 1 - (1 - similarity ** 2) ** bands() >= 0.999 > 1 - (1 - similarity ** 2) ** (bands() - 1)


def test_finds_exact_and_edited_notices_and_nothing_else(rows):
    filler = " ".join(f"word{i}" for i in range(3000))
    edited = MIT.replace("person obtaining", "people obtaining")
    data = [(1, f"{filler} {MIT}. {filler}"), (2, f"Ä. {edited}"), (3, "released UNDER the mit-License!"), (4, filler),
            (5, None), (6, ""), (7, "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."), (8, "permission is hereby granted to go")]
    out = {r.doc_id: r for r in scan_licences(rows([(*d, 1) for d in data], "doc_id int, text string, licences int"), NOTICES).collect()}
    found = {i: [m.licence for m in r.licences] for i, r in out.items()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: [], 5: [], 6: [], 7: ["CC-BY-NC-4.0", "CC-BY-4.0"], 8: []}
    match = out[1].licences[0]
    assert out[1].text[match.start:match.end] == MIT and match.containment == 1
    assert 0.8 <= out[2].licences[0].containment < 1
    assert out[2].text[out[2].licences[0].start:].startswith("Permission")


def test_related_licences_keep_their_names():
    index = NoticeIndex(NOTICES)
    for name, text in NOTICES:
        for around in ("", "some other words stand here "):
            assert [m["licence"] for m in find_notices(pa.array([around + text]), index).to_pylist()[0]] == [name], text[:80]
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = [gnu.format("General Public License", 2), gnu.format("Affero General Public License", 3), gnu.format("Lesser General Public License", 3)]
    assert [[m["licence"] for m in t] for t in find_notices(pa.array(texts), index).to_pylist()] == [["GPL-2.0"], ["AGPL-3.0"], ["LGPL-3.0"]]


def test_empty_table(rows):
    assert scan_licences(rows([], "doc_id int, text string"), NOTICES).collect() == []
