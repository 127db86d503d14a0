"""Digests of the normal forms of full licence texts, by SPDX identifier without its suffix.

A licence has several: with and without its appendix, and as wrapped lines or
one line for each paragraph, since a wrapped line that starts with the word
"copyright" counts as a copyright line.
"""

LICENCE_DIGESTS = {
    "Apache-2.0": [
        "ad7e056f1baac3b623dbe1fb69b611dff312f2a1d134ada9c24631e968ecbf1e",
        "c48d72ffbf1ca699b0788030ec8b39260f33f0f36829174a00296bb2151d09ad",
        "c7c8052e39a06a64100e09ab734f09830b5a322df6c8a55505c4a577d57f0d9f",
        "cdffc30d1aeb1073930e75010b9dbe51c61556cadcf2e9063b15702b14e72e97",
        "e5f92aceb8f28a89b27e94922e499120000fa929283ae82dd448f42cec1faa6b",
        "f9b5e25d3e7a766540c327c6edab3be246626f544b647db3663ba439cccc93a8",
    ],
    "Artistic-1.0-Perl": [
        "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702",
    ],
    "CC-BY-SA-4.0": [
        "4dd2d8faa991a43111f73718974d1a9133ba1453cd76d174da75d163e35fa974",
        "def99b23ba8930a02c111ffb99c0c4f55f9fd9bb38ad3ffe9df58fde3aac4247",
    ],
    "CC0-1.0": [
        "34a68fcf53fab1d7fbe666f3b7529cfaaf82d7537717b1b39275e7538c15eaa4",
        "ac2c7f5b861b312c6eeff6afe63310cb981999f89b3f79eee89e4f29112c2e32",
    ],
    "GFDL-1.2": [
        "b8a2445605b1deccba655f9c9e334bc6d85e8437a920bcbbcee2a3851c84a4e2",
        "de00424cc5a59a402a4dba238f2c2c3baee00cf20913f6668fb7b309d61f200f",
    ],
    "GFDL-1.3": [
        "29f5ac3a2271cf929977316d145e0e6f0998a521aeaa7db005f62193423209f6",
        "c0d151f99548ceea3fa31d97247c0f89eb3d76623b711693a83b9684b7fb3839",
    ],
    "GPL-1.0": [
        "47dcf5c10086f453e4166de00ce28e8af707c039d0ef0a906825c6276417bd5a",
        "7dcc6a207ddc12c73cb2664ff2c920f639b9030ec9272eb230e95dad64392fb4",
        "d978d7777ec6cfe777c49fa92dad92bb62ba9158b2d74f7240e500c3d6a99a7d",
        "e1af0d937a3ecca63fa84534f5a311196b23e814cb4dc228c2e42d3cf53d5a1f",
        "e94ec89c734e3d3a1d8890568a4ea70a80c1daeec2b826e46046612b00233ecd",
        "f28c3f6ddeebf3a6fca9ea2644641e6cc9513da06051f5e29748c822507d4e0e",
    ],
    "GPL-2.0": [
        "556e1aeccc7c80efead9e3ea7de1a97d6750abd7a671ad06221f910b2523f6ec",
        "652aa03b0e13f5393ad2f49e9e203ef509d88747d904ab36b7ff23bc92c4a6f6",
        "72604abc0a8c65acf1bd3752dde18e27c9514e9935542277b78db2df2539b2d0",
        "80f1ce49e07361792a298080c484480022503a649334e1ed0528f675bbb1a568",
        "8f935a04bf719d7ffa8b3031893583597de6de8d8ee462385078ec16d3663647",
        "a2febff1bf438f72cabfa4896fb6961b2d2535f9414d4ea76bc79dd8c17da013",
        "b1d24ada65e222347fffb648288192df8435a03726ffd2e0b91254b1c072dce1",
        "b764688aae8c3d31a0bc51278c58d36ff7cbb1b4d2bfd75be28efd71434e1a1a",
        "d6d1ba652f28fd3d7aeb2ee4e7f91b3c2e83af095a8b380941c68c7f086f80b6",
        "ec8eeac12ebc834f0bb39d18116e2bfd549ce6c1146b1a08e4fd15131de7452f",
    ],
    "GPL-3.0": [
        "27c7d4a052cb5b68f1b41c3fa933ce9796ace78aeed0819833b4f8102a6eb47b",
        "45c34eadc75c338cdb10211ee6f4d0ba1b99b4cbcb9721b0f7640ed84ece56e0",
        "5a03c45024821019e59bbbf8d5bd13f8395e4e13204f3e1cf7fb58b2422ec219",
        "5f2a50a9992bb0876b72f2f4aa01fe19483256c2a31f8e2bbdf99ae4234cf656",
        "69a19fa00710a84d83ec8e9bb9b15c7f42c9598b02028ac43f385e2eb740206b",
        "8fad57b7514963b0b2cdf15e7e136927e96df62825eb4d2dbacfa1b4c70afd75",
        "a3befc99a52b31d6651d10d3a5453a64872b0c7adfec0f91a471a9df284d545d",
        "ad4a8c0f86b40eeaec03087f95684ff7965ffea480d1a58d4d7d9cb5ea929725",
        "bda82f3a202b0f0ebf2cc2ab21865abcd306566ed767f7335ad3f831da3f456a",
        "f4ef841ad817ef1f3aa483ee10cda8ce0398c1afa483f6ed9a3594bfd0ee9957",
    ],
    "LGPL-2.0": [
        "0e232f5148eaf519e1fe530a506558682e160766e745d71f76dcb2b13ef3225f",
        "1c390304833b81a5fa982d6efb6c1685416236b80394d3ea836c114775f52898",
        "22ed33ff7cff80376305831bc9b89f212ee083fef059e07d26fc6539af92d709",
        "2ddac010c03a3936ab2c995f46fe2292baa7c32a2962815bcf457e2d9922b8aa",
        "b6286e783a5fad2f6f27a621ae393e145def58e4b03d7ba66750503d7cf1ee8c",
        "de5b6741a0033c388f6503798d50262c64399e3084206c7ee1df73d938d7450a",
    ],
    "LGPL-2.1": [
        "171f2d45fa2afc47b8e8ca41746a1536df8dd55aa45d1b3156455127228a9287",
        "2ea96ab15a00da168ea525facacbc154d91d69b0b045df4e38bcb415c0478690",
        "4ce3618a341bbe3abe22294d722e719fb9d047fa281050be13fc91661be5943a",
        "50713fe09129a7300edd1293606b38f4f6ac556503c12ac145fdd326c7e37c26",
        "5c49ca4bb5f8978a746db1b5aac9bdf70c1bbf9ddc1c9edc418261e2ab2bbe0b",
        "7a404fd7b41911a06be139404e0720c79fb4e5de032f90555f40f71ad258b69f",
    ],
    "LGPL-3.0": [
        "11a7eabf884f5575b70a6cff6628e05126a0a629a3b4fb202a995d21f65452b8",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "e04daf5da686b1e71eab21be6ee42eabdbff905a32aa64f99b4b7a1819121608",
    ],
    "MPL-2.0": [
        "05489d56ecf0ca6003c6bbd52225d37f04c3fae5d55bff0135beb54ead660594",
    ],
    "NCSA": [
        "5f61a1bb69bae717618d174e04048f6736e5e389d4085dbd8366cc6bd796a0e3",
    ],
    "OFL-1.1": [
        "a4915a2dcd67c648b73ad8364858cba28bbfb700e62ca5847e2c30544066e01a",
    ],
    "Unicode-3.0": [
        "c8872bc68de96ac9828c6f8d80528b3802f565f516a1c3319df506e3bc63409d",
    ],
    "Unlicense": [
        "fd1b07be5f4f94926b6ea4df3943b05ab90c1a1f3b1a3d574ae7ab58bca58fff",
    ],
}
