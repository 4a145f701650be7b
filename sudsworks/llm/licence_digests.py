"""Full texts of common licences in their usual wordings: SPDX identifier, and length, first words and SHA-256 of the canonical form."""

DIGESTS = [
    ("0BSD", 590, "permission to use copy modify", "25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c"),
    ("Apache-2.0", 8585, "apache license version 2 0", "36229a9956938571a99113d590fb0e618aa4a86f7ddbf0874bba96f83a26a8a5"),
    ("Apache-2.0", 8613, "apache license version 2 0", "e80c728dad9283541363fd9f60e4c0527fadc838f92f45f514c14da7f0a481ad"),
    ("Apache-2.0", 8772, "apache license version 2 0", "d224ba12cfe9acf1f43040b2d10847a4d6e8acb4d24ba75b6fa7a80ef6c0d173"),
    ("Apache-2.0", 8777, "apache license version 2 0", "6ed232a1aaf66db92997c53c056b853f2a64b9f74585489f71cbae1bb4d6d166"),
    ("Apache-2.0", 8778, "apache license version 2 0", "cde7bc24bdbd45dc163ffe3310ac18828bc61ca29d7022e5423fc27c782c807a"),
    ("Apache-2.0", 8790, "apache license version 2 0", "73edc0857c4e7d6759deadcebc70ab917dfab03ceecb0086c7e96ad283e090d5"),
    ("Apache-2.0", 8800, "apache license version 2 0", "7e4cacfb3b699cc8a834ab6729fa4dd4a52b4425de29d1de7a82882a520eaaf0"),
    ("Apache-2.0", 8805, "apache license version 2 0", "108490d21e2d3edc9128233e48fabc169818d0c7c5f0bbdd58231a367d2d6c87"),
    ("Apache-2.0", 8806, "apache license version 2 0", "46262ed7a2a06fdac885b37f111be9b18bbde572ab1edbd2f416d673551ab967"),
    ("Apache-2.0", 8818, "apache license version 2 0", "e951b30d57a71b143aa7a7b2b957bdc417741647df5e4baf5de8e8ac94824f64"),
    ("Apache-2.0", 9320, "apache license version 2 0", "63337e0cb758a1cfa16450257a12e8303c51892cd9de5c5332e9bfdccf9d8665"),
    ("Apache-2.0", 9629, "apache license version 2 0", "594673f8fe0542761280c31fa6f0d1eca9f491e533af6c2c1fef40b1c4229b47"),
    ("Apache-2.0", 9821, "apache license version 2 0", "045649cdaf85384ba827242062f2f3b36409835c98d297e25177cb1faf7c2847"),
    ("Apache-2.0", 9823, "apache license version 2 0", "62c23944e22c7e1579b00eab372c8062d04f03e360aaab08b4030b71d5eac153"),
    ("Apache-2.0", 9824, "apache license version 2 0", "0a09c501d26325d3cfff28ccbbe637f6291eaa7f0c46c52ffa6d8b6147eab02e"),
    ("Apache-2.0", 9835, "apache license version 2 0", "992f00b91c252918199e8525b6507259bfa269f9b216ac4edef73d1f91e32f3d"),
    ("Apache-2.0", 10229, "apache license version 2 0", "024b17e6862f01cdebc71ba6429cc8b2460075171db2da56624e1750454935ae"),
    ("BSD-2-Clause", 991, "redistribution and use in source", "570d4c1c3fb931dadcaa2f655f0cfd419ecc9f063c66ed4cecd1fa3fab9ecbb6"),
    ("BSD-2-Clause", 1172, "redistribution and use in source", "11480daa598529ee4b61b822259e07a574bcd8f43220f1accfaff1c2a89f9b3e"),
    ("BSD-2-Clause", 1176, "redistribution and use in source", "6091119410d6d441128c7514a97969723030816ec99a6b3939b6c4dfbe349d7e"),
    ("BSD-2-Clause", 1178, "redistribution and use in source", "7f6e6505a349da29c401724c48b4ff7c689b17918f73b76e869cde262e4451b9"),
    ("BSD-2-Clause", 1178, "redistribution and use in source", "de57375c814e70e786248ba1fceb30162dda44f473a4d05d2bc673d0bb2dccd3"),
    ("BSD-2-Clause", 1192, "redistribution and use in source", "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2"),
    ("BSD-2-Clause", 1194, "redistribution and use in source", "c5cb44b340dfa97436d18371e401686dddf3451388afa1a24c0e410cd7a38b24"),
    ("BSD-2-Clause", 1195, "redistribution and use in source", "46e8e9d97227f5c0a355566a0415b6f790b5df13e03fdddf2ac75a47584735a9"),
    ("BSD-2-Clause", 1196, "redistribution and use in source", "5151319f99abfc15f9a1aab05c799faf3b0e5715fac5a5812b9d3566ae984374"),
    ("BSD-2-Clause", 1212, "all rights reserved the bsd", "775102bb86e499f8499335b2860b33fe6d0cdb7db4c041009849f8f757fd0e8d"),
    ("BSD-2-Clause", 1214, "all rights reserved the bsd", "0b1aa9d422a528c9e5c759d72d3b4d9285ba612e972920948854e08f5ed5f2ed"),
    ("BSD-3-Clause", 1284, "redistribution and use in source", "7257b7106fa21c7263bee1b239814b091b91025a5291055728ac620ed3dc4291"),
    ("BSD-3-Clause", 1318, "redistribution and use in source", "1050fa0da68d9869d8a642f4aede3fa09ac0048e543c5717796c486d8f688e22"),
    ("BSD-3-Clause", 1329, "redistribution and use in source", "be43fece2d15c77c72d5639e5ba1b63868531777e8202c5fd5da9283f31194cc"),
    ("BSD-3-Clause", 1338, "redistribution and use in source", "2505e5adfd04bbe2ff8b714a063b57e2105f5de059205f96fcbaebf7d9b3d42a"),
    ("BSD-3-Clause", 1361, "redistribution and use in source", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("BSD-3-Clause", 1364, "redistribution and use in source", "70fb1b02da268cdfd3d663c47a564c6bcd454303faa8a48dab04f9aa322d790f"),
    ("BSD-3-Clause", 1366, "redistribution and use in source", "b49db4ec54b027d8528059d3dec6abd35d33bf1c26e3c7480ec5e198eead91b5"),
    ("BSD-3-Clause", 1369, "redistribution and use in source", "526279aa5ce65fb23ffd45ae5430abc95af7bd6118ff94cc2842185ce6aa2c02"),
    ("BSD-3-Clause", 1371, "redistribution and use in source", "f455d6e0f90f61de38d85f6a312ca47da45c799a616bc0d1d0813e081018bf4d"),
    ("BSD-3-Clause", 1372, "redistribution and use in source", "61642b45ed225cc22abbe878f2f776b3e86ae2e69632e63b91374115579ed05a"),
    ("BSD-3-Clause", 1373, "redistribution and use in source", "a196223420a6830cb01d458dd966483f43e22e22d47bfbd24d45ecb5d062e191"),
    ("BSD-3-Clause", 1373, "redistribution and use in source", "e8a24f121d3544777ef2cde8df4cde6877a17bf1c0d23c49813a2167c0fb04b3"),
    ("BSD-3-Clause", 1375, "redistribution and use in source", "549a0b4960f4ffdc99ff68cb9cd4c3e22cb7891b5fc166e37fbf5e344399dce2"),
    ("BSD-3-Clause", 1375, "redistribution and use in source", "dc4d5134c964e004931f093e62245e46181f326f13bb71cd54b9555b835fe7b4"),
    ("BSD-3-Clause", 1378, "redistribution and use in source", "033277db679b3d4f47d218756716157e16923afce7d1363dd3ea9f564dd86142"),
    ("BSD-3-Clause", 1380, "redistribution and use in source", "684e3709d6b7aed00500553ffaf2a484621ceb463984caf6acb2ae925c199bae"),
    ("BSD-3-Clause", 1382, "redistribution and use in source", "ce8bb67a53237cd3fe76f07f29fd4ed087ea414c86565aa76db54c9f166340b9"),
    ("BSD-3-Clause", 1384, "redistribution and use in source", "6e5bc7d06b9485f41b9e2e272443a94351b113b594b4615a14a64b741fc6d298"),
    ("BSD-3-Clause", 1384, "redistribution and use in source", "6e5c6b0bb7c7122f3503797e36c5bd11ab8f8fcd12bba4c0788557d5e28ea991"),
    ("BSD-3-Clause", 1386, "redistribution and use in source", "457c53dd00cfb1ad6b2d982505710baf9b5310060b8c65934fa903cffb735346"),
    ("BSD-3-Clause", 1388, "redistribution and use in source", "b295fb7e8a1949dcec399ec08e4281c59e4487695f2334384d2a54899d7a1e18"),
    ("BSD-3-Clause", 1396, "redistribution and use in source", "8c62e1e4421c17f3f9b3d4e9e1b670ce01b7e5bec1d511f9222a35aedd2024b5"),
    ("BSD-3-Clause", 1405, "bsd 3 clause license redistribution", "907ca4d9e1b9f1f0223143275558eb7e180c2921a94eeb951ee099bef4515792"),
    ("BSD-3-Clause", 1408, "bsd license for zstandard software", "a6747f40b83da9ad3cdea0aef581d4a8956fbda1850ac84bc78bd365d97893d8"),
    ("BSD-3-Clause", 1410, "bsd license all rights reserved", "f4867cfcf0963b6293c4784d5031761e201e63c2da387921677cd36c42078803"),
    ("BSD-3-Clause", 1419, "bsd 3 clause license all", "4fffa84d4e2f11e1d8f9476c00c8d19d251a50ad48eb197244cede633528d83c"),
    ("BSD-3-Clause", 1425, "bsd 3 clause license all", "c6f54b574c74e2894026b00c7b3c269ed2d9857774df2d9da1d223e055b019b3"),
    ("BSD-3-Clause", 1439, "redistribution and use in source", "72fc46cfb3143d6675c789a62b4549c533d02505cffca2f74512881b14bde8fc"),
    ("BSL-1.0", 1242, "permission is hereby granted free", "4f4c9e65217414246c604405ee4900201bd9f230d226fa803a0b7a1f5775bf85"),
    ("BSL-1.0", 1294, "boost software license version 1", "5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded"),
    ("CC-BY-SA-4.0", 260, "graphosaurus c by the petgraph", "d32bdfed084dd0a24d378d285503490f8a08ed175e412014e5f7b1090f8b01ce"),
    ("CC-BY-SA-4.0", 17396, "attribution sharealike 4 0 international", "50a2b6974b5ae60c8ced20f4a8bbabc686064dc29aa45d6330ca3b75eb445a34"),
    ("CC0-1.0", 6692, "creative commons legal code cc0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.2-only", 19583, "gnu free documentation license version", "8446e2329e3fe2b35501056164a645d74fef33dc1b8a2a132629bf1935fa72e7"),
    ("GFDL-1.3-only", 22013, "gnu free documentation license version", "961b6d8afa12e353079f8676ad28084c800a46123e76f7f4f7e7f81df82289dc"),
    ("GPL-1.0-only", 9385, "gnu general public license version", "623616c29d1b130de555ac918949fb7b05b67711999871d9d8f68d4639e91089"),
    ("GPL-1.0-only", 9413, "gnu general public license version", "91b305cf86edf86f06cf0d2e2fd9a19411380eed7bcaf9a3cfd5df4653d4fa22"),
    ("GPL-1.0-only", 11700, "gnu general public license version", "179b24a3b847bc456dc9e24dec488fcf78bfd5ee810b7bb21f6a280feeb85d37"),
    ("GPL-2.0-only", 14410, "gnu general public license version", "4cec7467fbecf49c0c5975a8132275e96e7697a01d84b50ee15ba4f762de2ee8"),
    ("GPL-2.0-only", 14425, "gnu general public license version", "a0f052fe8540a21e2bf7e35a53e28107fc15b51d669013a73235a8245dc43a70"),
    ("GPL-2.0-only", 14438, "gnu general public license version", "ff1884974476f55985ea44262ada061ef110ef5f4d82c11dce4c50b8b002c3dd"),
    ("GPL-2.0-only", 14452, "gnu general public license version", "255577de4e1e5d93258ddab6c40c41231b97e109d43f4b552501c6d77285763b"),
    ("GPL-2.0-only", 14453, "gnu general public license version", "403e004f45fff0ae4c6a19f4e03e69dd207ab7a568336f0fce17b199ad12fc82"),
    ("GPL-2.0-only", 14453, "gnu general public license version", "688cb50d2cc8b9b342ac03dd4b8af43e473dd0974b2250d4362cd69761b4bd71"),
    ("GPL-2.0-only", 14480, "gnu general public license version", "c33d2f29477d94c3f3e48ae230c47966a4f4c05a0f6087cf607e1589848d2986"),
    ("GPL-2.0-only", 14481, "gnu general public license version", "84f7c3902e0575d69ce506c11c2002a34d030ee7594da25839bd15deed23be3a"),
    ("GPL-2.0-only", 16788, "gnu general public license version", "a99876879638f9e2e86e2838a77907de72b237fdeda413294d6d3cdc2ff239d9"),
    ("GPL-2.0-only", 17009, "gnu general public license version", "1ea7add6a895de8af66e5e25bf41afdcd61335a8be1387373a55613ba8267fd2"),
    ("GPL-2.0-only", 17082, "gnu general public license version", "347eef57a7190d22ef1598afc17d6eea735907b5b65051679bc93ff1b68a87b0"),
    ("GPL-2.0-only", 17114, "gnu general public license version", "cf74dfa78ca9ac981c7ae9e50c4ecfb828df2e5ef2f1646368388676215766b5"),
    ("GPL-2.0-only", 17116, "gnu general public license version", "98dd1f2a0eb820bd6b5cfb039f8d2e60cd745321b369f55d6dfae9898316363f"),
    ("GPL-3.0-only", 30827, "gnu general public license version", "c6535ba0b3a7eeab24b16d1cdc40089d1e506d68896f931595f017655776e6ef"),
    ("GPL-3.0-only", 30855, "gnu general public license version", "84f29717a0ad49707a3d29874372876a66964133b5bfadf8a0ebed4a2c1e65b6"),
    ("GPL-3.0-only", 30861, "gnu general public license version", "fcfb15a67067d0b17c2a21ccabe97fd70219bee96294341c05c89363fe8e4644"),
    ("GPL-3.0-only", 30889, "gnu general public license version", "f612c757c5909d9bdf5916b3df9755e631b284f55f58e1db1737800a7cc3c3e3"),
    ("GPL-3.0-only", 33296, "gnu general public license version", "70d48878014c6ebb2c479fb985a0cbba0813fd30ec063c177945df0fdf5dca45"),
    ("GPL-3.0-only", 33329, "gnu general public license version", "0be75bdd401b42e1ca5bcc5c7d904d10d1a7bc93062745c889911fc530a98156"),
    ("GPL-3.0-only", 33330, "gnu general public license version", "d26bf5923009f637a7e8932114ab3a19cd778719a399c476a3c19dd514b7a656"),
    ("GPL-3.0-only", 33332, "gnu general public license version", "13472925126d33e0f744b73dfcfbcb017bf5c0cdd995cdfdb43c305f4bbb64c2"),
    ("ISC", 665, "permission to use copy modify", "e6c96435b5fbfb15dab0d6a0efc6a1c5858afdce399e83ada3e53afcf1b563e6"),
    ("ISC", 673, "permission to use copy modify", "f761c9a501035d9f436a1a2bbd08e055e5bff5beee12efcf562978fe57360e68"),
    ("ISC", 676, "permission to use copy modify", "280d76b420aeff51730e96577a2466120c91213f03dd50d60107078c498c5b29"),
    ("ISC", 677, "isc license permission to use", "5fb628af212d6618ceee2210c60a5dee79b64f7c54d6cb2c7b40f19369024708"),
    ("ISC", 679, "permission to use copy modify", "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a"),
    ("ISC", 680, "permission to use copy modify", "30fe7ddd14f7f6d7bce47da437bac0dc1a88496b90a9be0b1bad8404b114c011"),
    ("ISC", 681, "the isc license permission to", "0afd3b319501518319787836e8bac829e7aa752d1ac129c3e5e94f53007ab195"),
    ("ISC", 689, "the isc license permission to", "4407eb89dd3b0fb495b4681ddb0526c6aa98fdc9db3bfc4706579b2504e26fcd"),
    ("ISC", 691, "isc license permission to use", "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee"),
    ("ISC", 695, "isc license isc permission to", "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1"),
    ("ISC", 695, "the isc license permission to", "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db"),
    ("ISC", 697, "permission to use copy modify", "b5b951531a352474edea39b1b60c7f6e0def017f2ced90ec4e2d776a7a0fe7d7"),
    ("ISC", 708, "isc license copyright notice permission", "78d12b012407f04494ad9447817157c702f9bc389600604ae4e0d6a025f6d32f"),
    ("ISC", 709, "isc license permission to use", "69fa52c152296f7b9c7d20421e8752565bd496f38557ccde49c1d496ad175784"),
    ("ISC", 731, "isc license https en wikipedia", "de7c08e81ddf4237c6e5be0d29f97f5cfbfdfdf19d0bd1720f3306a4656a870e"),
    ("LGPL-2.0-only", 22246, "gnu library general public license", "b927da98cda221c8fbc56dfd2b6b2e80f6df686482d12dbac6b79da1ce6bb98a"),
    ("LGPL-2.0-only", 22274, "gnu library general public license", "e29dcc167f8a363847b3c4b0a7ced67d7a2bb7b9112a3311b6877a9c0570d635"),
    ("LGPL-2.0-only", 24064, "gnu library general public license", "b44443db08c4f1015c37070ba860c73e3070fe73bfc235830ce588a82b0352d5"),
    ("LGPL-2.0-only", 24073, "gnu library general public license", "8abbc617c742ae62212f118ee309d25719dc0426c5740c4d30987e686e211e72"),
    ("LGPL-2.1-only", 23292, "gnu lesser general public license", "0d5a3de81b531d93d27354ec892c9a246c640f9cb2499fae23d9ebdff3689de6"),
    ("LGPL-2.1-only", 23320, "gnu lesser general public license", "8eae2720276ca6c53a91a3b6a20e5e0bbf82d8487732264787132dc174da4ee4"),
    ("LGPL-2.1-only", 23334, "gnu lesser general public license", "2a9689b90bf823adea3df9024818d21d6041c74f3f12ab46ac5ac4d86f654b2e"),
    ("LGPL-2.1-only", 23362, "gnu lesser general public license", "2858f5a00f6672bd47f63b69b9bf4e1bc31f3541b08a5a263e59d9b384f72fdc"),
    ("LGPL-2.1-only", 25046, "gnu lesser general public license", "8c36270bb9a259d4ac995bceff2e45c539fcbdb9c51fc8833120c65441bfec1f"),
    ("LGPL-2.1-only", 25151, "gnu lesser general public license", "3dec28aabe933b6d90955e7c82917b7aa81d737b45e832c85bc4d8e9ff396fa7"),
    ("LGPL-3.0-only", 7104, "gnu lesser general public license", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MIT", 949, "permission is hereby granted free", "43b1ae5ffe92942e7f127205ad73564db8fc629d187538de0c3c7201704b7a51"),
    ("MIT", 967, "permission is hereby granted free", "34a7a77651e43abd07cbd9c72cb035a5ba951ada4af819f95d6ca6fcfab5813d"),
    ("MIT", 972, "permission is hereby granted free", "e0e523c011a131dcbfacba1cc5ea9b892ccfd75ffd71d295bca294a47accacb5"),
    ("MIT", 972, "permission is hereby granted free", "fc7b80ac7b7de2cb10740bbfc1bebf3c5df37f5b522907441d740ca08b10b7fd"),
    ("MIT", 975, "permission is hereby granted free", "eda77a836900de88fe4121da64d1ff4fcc86e79a71cc65af045c0feeca07efb3"),
    ("MIT", 977, "permission is hereby granted free", "902120c228f0f877df586e7daf5ea4a82b93ad87970cf89294a16c16ed3f5e18"),
    ("MIT", 979, "permission is hereby granted free", "e74ff3412145c0a8cf1b8ea215eae5c7c8817eac1dbd0d7b44645dd16e539f0e"),
    ("MIT", 987, "permission is hereby granted free", "0d23c5f37e62d6c4f181e46d136a67c97cb911d36c0fc307e30620e06c042128"),
    ("MIT", 988, "permission is hereby granted free", "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c"),
    ("MIT", 988, "permission is hereby granted free", "6558df92d4a018ab5cc3f98c11fc75bdfaf4e332cd29da4868f610d68589e1a5"),
    ("MIT", 990, "permission is hereby granted free", "388bb27cebe07154795aa23536e6d444a9aea8cfb67e9dad10cc83a279cdc041"),
    ("MIT", 1000, "mit license permission is hereby", "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164"),
    ("MIT", 1000, "mit license permission is hereby", "6cf640352146a6dbce8acc0576cfc161911d96c00fb726a47aa3b1758bf3fcd6"),
    ("MIT", 1004, "the mit license permission is", "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f"),
    ("MIT", 1008, "the mit license mit permission", "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127"),
    ("MIT", 1010, "the mit license expat permission", "b23543d4a11ffce610d61d88cfdf9fbc43735587d253115c11639bd03b63dea3"),
    ("MIT", 1013, "permission is hereby granted free", "b85af524b7c4bf989483ae5ab318133d2e06aca4e9dd49d6d231882d5fc2ed3f"),
    ("MIT", 1017, "permission is hereby granted free", "74620107d78b567f655cb06d51f930a5e0e3cd3e1a2478bc7b860e678d8e447b"),
    ("MIT", 1019, "permission is hereby granted free", "ce42671aa112654be84567d7873a199d44832cf231d58a9bd71714519200a094"),
    ("MIT", 1024, "permission is hereby granted free", "a2edba2708402cc1fa3e9fbe9f62edffd8cbd25d00bd7575f20a6e04a1023d5f"),
    ("MIT", 1029, "mit license permission is hereby", "07a0c98d1dbf0062cedfbb5e38df91d8bd896a09ec198aa53c51fb2115592bd7"),
    ("MIT", 1034, "mit license file permission is", "87d3241a9568b55ab9e8887ac6ef8b147a1477fa7469782999e32f0f7c7a160a"),
    ("MIT", 1036, "this software is released under", "c9e0b21ff70f6dd1855f8a502dd7a9f1911ad6fcf2dfadda0b0770fd5a43808c"),
    ("MPL-1.1", 22340, "mozilla public license version 1", "fbe9a0b96f52e03cb474f9a7083781399c011279e85b548118563ec96e659354"),
    ("MPL-2.0", 14271, "mozilla public license version 2", "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9"),
    ("MPL-2.0", 14272, "mozilla public license version 2", "3dacd2c104719e7227969cbdcc7d581518827199e830b9379627eec0a32f8ab7"),
    ("OFL-1.1", 3868, "sil open font license version", "2d402e158d9c56bd10c82cf3dff848c1a5789613b6249cf2a6090dbc89516498"),
    ("OFL-1.1", 3884, "sil open font license version", "fb61d57e4fbd3c62aec9bc071ac089ef9ed09d4f4fa1029a931202e1f8430d5b"),
    ("OFL-1.1", 4033, "this font software is licensed", "3d94d8a333c8c9d3abf4a8d1eab5c01359c8ae71c02395067c5a8447a823311e"),
    ("OFL-1.1", 4067, "reuse ignorestart this font software", "931e4bf2fd3acd418a60fb1645709a2550317731e1c13645f198e67a504574fb"),
    ("OFL-1.1", 4141, "digitized data copyright c 2012", "774f41282287d71a6394326e7f4edc0d4cd539bfd19432133e4b3bff3b33d840"),
    ("Unlicense", 1170, "this is free and unencumbered", "e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229"),
    ("Zlib", 784, "this software is provided as", "1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7"),
    ("Zlib", 797, "zlib license this software is", "99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a"),
]
