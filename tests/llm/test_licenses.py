"""Every licence family is found by its SPDX id and by its name."""

from orderscope.llm.licenses import FAMILIES, scan_licenses

# Label, an SPDX id, a name.
KNOWN = [line.split("|") for line in """
mit|MIT|MIT
mit|MIT-0|Expat
mit|MIT|X11
apache|Apache-2.0|Apache
gpl|GPL-3.0-only|GNU General Public
lgpl|LGPL-2.1|GNU Lesser General Public
agpl|AGPL-3.0|GNU Affero General Public
gfdl|GFDL-1.3|GNU Free Documentation
bsd|BSD-3-Clause|3-Clause BSD
isc|ISC|ISC
mpl|MPL-2.0|Mozilla Public
epl|EPL-2.0|Eclipse Public
edl|BSD-3-Clause-EDL|Eclipse Distribution
cddl|CDDL-1.0|Common Development and Distribution
cpl|CPL-1.0|Common Public
cpal|CPAL-1.0|Common Public Attribution
eupl|EUPL-1.2|European Union Public
artistic|Artistic-2.0|Artistic
zlib|Zlib|zlib
libpng|libpng-2.0|libpng
boost|BSL-1.0|Boost Software
unlicense|Unlicense|Unlicense
wtfpl|WTFPL|Do What The Fuck You Want To Public
psf|PSF-2.0|PSF
psf|Python-2.0.1|Python Software Foundation
php|PHP-3.01|PHP
ruby|Ruby|Ruby
openssl|OpenSSL|OpenSSL
postgresql|PostgreSQL|PostgreSQL
curl|curl|curl
ofl|OFL-1.1|SIL Open Font
ms-pl|MS-PL|Microsoft Public
ms-rl|MS-RL|Microsoft Reciprocal
osl|OSL-3.0|Open Software
afl|AFL-3.0|Academic Free
ecl|ECL-2.0|Educational Community
ncsa|NCSA|NCSA
upl|UPL-1.0|Universal Permissive
blueoak|BlueOak-1.0.0|Blue Oak Model
odbl|ODbL-1.0|Open Database
odc-by|ODC-By-1.0|Open Data Commons Attribution
cc0|CC0-1.0|CC0
cc-by|CC-BY-4.0|CC BY
cc-by-sa|CC-BY-SA-4.0|CC BY-SA
cc-by-nc|CC-BY-NC-4.0|CC BY-NC
cc-by-nc-sa|CC-BY-NC-SA-4.0|CC BY-NC-SA
cc-by-nd|CC-BY-ND-4.0|CC BY-ND
cc-by-nc-nd|CC-BY-NC-ND-4.0|CC BY-NC-ND
busl|BUSL-1.1|Business Source
sspl|SSPL-1.0|Server Side Public
elastic|Elastic-2.0|Elastic
""".strip().splitlines()]


def test_ids_and_names_of_all_families(spark):
    assert {k[0] for k in KNOWN} == {f[0] for f in FAMILIES}
    texts = [(label, text) for label, spdx, name in KNOWN for text in (
        f"# SPDX-License-Identifier: {spdx}", f'license: "{spdx}"', f"released under\nthe {name}", f"The {name}\n  License")]
    texts += [("proprietary", "All rights\nreserved")]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: ",".join(d.label for d in r.detections) for r in scan_licenses(df).collect()}
    assert [(got[i], t) for i, (_, t) in enumerate(texts)] == texts
