"""Digests of full licence texts, in the form that ``licenses.letters`` gives them.

Licences have several where copies differ in title, postal address or appendix.
"""

FULL_TEXTS = {
    "Apache-2.0": [
        "11379be9a942fb3b98beeac5586577c236bbebc6387512444b4f79703838a0b9",
        "26e25f9824c3925d6c5d795b76fbbdbca439eb2967b55419dac2ccbb93d1c570",
        "5092e3111f472847aadb4ab56797068841994854c4aaa4532931b231d1bd7370",
        "6a1a6d9c1980dad2baca855e8f625a9004ff888eb0d0bb39c769344dec2e245c",
        "721ef2f36c5f24f3d81da7a731adef1e9eae5accebde714416a14ac09984be29",
        "9b6e583aeaf3da6a25041c939966f3b9a5b6bd44d37a7780a9dbf5d871f40055",
        "acab2b6562ed44fc8eae75f967657c635d3a1270a19fafbb8e9e73728b50eed5",
        "d02060b5620adeb95fd3613c3096eb0aa29782837e3d3a71695824d592d313de",
        "d83fbe187d2e663973e4b340607a9b89910f90639d4f837317c603ca4aadab23",
        "ed54447450d1630935ef0c0c37e91bfb606551dc21d59f6e2b8a93e48415cbc3",
    ],
    "Artistic-1.0-Perl": [
        "b30dc47c8a5cad74a0398ef60f91bc0ac291d203e516c173b0374a2d128291ca",
    ],
    "BSD-2-Clause": [
        "04b921d2bc53e319289ef48b43f441a813acf5df88ce24c61664359f4df96e88",
        "0e2c91d0eed58db68e3ac8b28cb513d878e6425f67c54f9ed8ddfeb85c3fb26a",
        "1328f1513430d5690e86eb9a63ac9031702d4570f7d910e9be7c7046cb091c85",
        "15e1913269d21e2fbf8d20ec464c156fa7433169a821c3fc49e177bb00e80624",
        "3d5f6f8f9430ca026a8d3d3a2b9e272104f0237db7ff6418245a43e0a29985aa",
        "40c9aa60d241e1f837169214d94ec46e8c3de98062675af13e6d389ce1604b62",
        "4301eb75156d53577c5d3811f7796763eb3701238d3bea7f7da5d2219d6c86f4",
        "5675b021b2ba2d464c465286862a178a208086103da034a096ec8371069a1e22",
        "5aa409909334f8dfd620301f01dd0c74107c07b0e73bbdf61bfcb439c1edb60a",
        "624de14be2ef2017e7b53bf80665edb88440999e5e1842f160e2f8f24d0878f6",
        "697eb6e5367b6d253b4e4bedff4bf93e789e306c9c4dcaf9bb26a968f319655c",
        "6b24f7706ff6862abf166795011f81da05106d0928ef920b29d5c2d53a1a8420",
        "722d916f7c9b7dea4d4d5ab3462d7dd139ea9e6cdc4660ff94819a222e0b2b54",
        "75d5bd8c5c75fe84ea5ff5b06a3a97e8ab32b72e970f98898bfcaea0f1647565",
        "7dd3b2de83e45af9b41994000703fe4b704f8824e3dcb0d60259465f2d49e182",
        "8abf3f3e70bebc832c127d2d73b7d10c2cdfdd5deb45f7543e6019af1eb861ac",
        "8bc74d4f66ee3c6514b234766e43a8956edcf8939bbb6750dbbb0090eea53dd3",
        "9a3b1b671dc3987184a176bfca20c7053837be8a3faf982329803cd7cde597f4",
        "a86eda40741c53a721392b9bd3ed890715cea13045c869cf57875a2292dbb325",
        "c4e84c0b1f0d61b0b11b45882981af1372cc689dd74e8e2954688fc6f3644413",
        "d5e9b7ffd801bad4437258252db54c646a95bc407a2c39a85f130ceb474f8b1e",
        "d9017b1b1610fcb51c5fa18230f1f8831bf1a8462e4b167386ed3c90e3621f0c",
        "d9f2740abb7ef6549965fb9192235d803ddd2fdd3ce5b9dfe574382a12d028b0",
        "e5212679d2f8c355930b5a6133b6be6abeb014f1c5014fe9859f8eef4960bce1",
        "edee88f20f5a750d85b84d19baf50f90bf49ea9160fb21fb88266d13e25e883f",
        "f4f84838c6cc036ca12e7dc8a0c23dd14aaf9be96e46f62b006a3e444c8fa1a1",
        "f811d2aadccecc65e44b8b6723ddb26b095306c16543750cf3e833f72bdcea32",
        "fc66a095802dae202e270749b160c9f6694afa4aa81aedb7d8dfca7318427e8e",
        "fc7481006941892aa529486ea2fb4648696c980bf792e98a575fffbbda3b4dd0",
        "fdf0d800304a71b77301d5177f8db65d9fd8c217b39064936c31f1d474c66cc8",
    ],
    "BSD-3-Clause": [
        "079522cb08ddeae2777d90d5c83bd12c120105e8bd40d7ff06501e79bf828cb1",
        "0c3b78ba795765b76a9710b3f0d1d68e9f6185e2c73ddb091df2738cdc7b48b5",
        "139a63b14a66d333d4684de836fe59643ba99a48cbad4ad0699fbd08fd9656fc",
        "161fa2c8543afae2a70ae404be7722e51fae591175d0967ac18a98e61d318971",
        "1ef2cccd73b195fbbce023cdc6f72b243918075cdd3d241d081f852604b1dd6c",
        "224efd08ca7b3c0cd1c9e56e5a61afc47297293942b1f8cd99a8d2d57d73549e",
        "31298e1f1dd46838cce8f4a1998079f22ad8307ff363c8ddf45b4a46da72b71b",
        "317d5e297c311734accce74e0b52007231d5fa4177c433b2a1ebd822d61f219a",
        "383432f852951f7c5eb04ca82a509828ea6056c3b544d0c5c43ec4c9088d46c5",
        "3a1b7a1b8c26f9afd046afc0f9ab7214181849160648fed52cc5b834c107449d",
        "4399b1827477106851ca03163a919f2e74ff7578f5c763528495463bc827861d",
        "4595694d6ba593737a952ccaa17aeb9d8199d07ea1b534b2b907d8acc56b242d",
        "473151756ef2dc94d684dc24aecc7230f3e07578548eaf2080f30feb4aceb315",
        "4d302ff1270965269e6fc12065b1ba47426f04e106b0ad4e65465b2e4517b1ab",
        "4d33aed999805b0824d86a5ba28e11bbc0e65b61bf6a292488bf1fc9254a1deb",
        "4d9f28dafdddf34a2029f5f6524381ee344951de305c3f27d93876c3e5e3912c",
        "4eb9e54cb178c4d43c2f2b45903586e9b1a00f09e5a7651c2f234e5fa278bb74",
        "602289408d3e54cc5dca0ddf92cd2b023628a196d8119e2f57ac51dd0714dd44",
        "662a21188ca884a69d81382e07f62eb4c8f707738871b5705d0551090663a16b",
        "6715065d8c2eaf09ffc081ecf245fc31acef7dae9c0ca77fa633cf0f7b1d7d93",
        "6fc27b5a3e96979b5571ed5fe254d3addae33d99e5706b928ae8b39d86e44e47",
        "77271468907449ab1732baa9bf5103439478df03437383769d40598efdd1b0ee",
        "77351ab4b3a5684b18247ccf02fc64028a3d7a9ed219cf701cc33c0750221ee4",
        "7e206d6955c636b28415b9635b00b44c51d7740779f20970b471ed5716f522cb",
        "8e3a335ac0d1910d19c94c63771693139c32f1e8728f02c9cb5f5d9c9fab0b71",
        "97003984f737a1c680ac5fca836188e84ed98344faae4a7b674c321f34a4f1b6",
        "994f78d93773b6ce02ef9e87c223b99b043f9cdca57b392023e21b0623454009",
        "a0b744a99d5ba6423e1bac5f3aaef13ac011ba68ebe708906e27c6df90d35790",
        "ab617af9812381a57fe6a8b77c7b7e7f71651e5816083064a5cf4e788754ff9a",
        "af1377e58958584dea07f409d63ca5672f47d698e2230c5472a4061cf26d046a",
        "b0c3a8d970ce4b31227f4a08c06ce3b1372245c7833dea6f2e0f4f8fc87ac6f1",
        "b7355230af8bb6a2ab36ba6f0c729ce185b255b467650927c55f4afda82afffa",
        "bc5502c990c766f73b472f6c06421fc4b98f57d1ecc9350c82c41b4126a7f856",
        "bcf7eb06caf4a4b31b0f961b1d103edcbccbacd4a4d5414c19641f23402daa65",
        "c72b246290e662182258eb4294bd6a35cdfc42c9d3c465e8fa665e1457547bd2",
        "c8ea1d97fe185040c7444ef9e0ce133f4c1bf82d821164293aac0b16297889bb",
        "ca33a02d8580a11113fecbd096970f69810de04f028547ceea74521797e865ba",
        "cd3bf5fdcfdbfc6c794784052c0abad5ff1fe0dfd53ef9a0420c60fefbd4ca0a",
        "d2930a82231e9649de6267d2a1a05ad44db97c41fc0820add62b8a76724dd799",
        "d35482059038edd92a772261af629614428cd664a4526a6d5b52277dec3cdee6",
        "d61ce9ce468b33a4852ff8e83c0a9781d3a4c970587aec0d66bf86c2dc24dfc7",
        "e4d36592348651fb20f4f2900b7c74f1d4f72596716fb220cf0590079cd7d48e",
        "e4e7d9e80886a5e0a2f270f7a55c1823d739e92b1d37d6e0172fb7d19c8458a7",
        "f092ab48465b52ca775a8961a5e4ed06c44625525e60ce1f4e333c4fb7e46589",
        "f3ab0feff6c4fc07570eb957537a048f6966f90204bc11cf4b9b8b5911f450cb",
        "f4935553531f1bead11891e3a74b897ebc3bfabdaeeeeea51d97e23edcdde1dd",
        "fae238ba4a8594989bff7ca94ad7ed1f68a65c798f2e07f6c832ca3ba02ea3d5",
        "fcce972f58b3067bbee7661abfb262950259f4faf36e412a06021cc40747dcb7",
    ],
    "CC-BY-SA-4.0": [
        "d34ea1dd8fef1885c381b5bae738988e2be3be2a11b21c615c703cbf09f81391",
    ],
    "CC0-1.0": [
        "6d4f8225d25cd68d7a806427f72ad55b8648bf5c71374404ce020d82d2758576",
    ],
    "GFDL-1.2": [
        "b8a4613ff2767c0bf9407433e5311d69bc7456ed4fe9bba7b82364784658cb8c",
    ],
    "GFDL-1.3": [
        "58002d90e676d89b5f7171fc9453d4221bddff7037e111ff76652196e79dfef1",
    ],
    "GPL-1.0": [
        "78e2c7830ac797cf4e4f7624a040a6722f371ef718ba954f7d098a0dfb45e2e5",
        "f0077538235080d4ea9268212a8e0696799c908e0efc51fd2b498d637ab3469b",
    ],
    "GPL-2.0": [
        "1f66665cd85d90b514327adcc018feedc35adcf541138b041fc4706e9ec8b562",
        "405abfc2ce799c83f4c0849b1f0f00bc7dd7431238b8cafa5d6177bb4451ac47",
        "7d44edf3e930a52d34d923d0a50888ec83ab92fe511a620d1bcdd06db36b2154",
        "d96225a40737a2b87daf75d037159aca1836590003aeb5ba9925f79e04b9bf49",
        "e07cb30b033c14c0a9cba5e7f1bb5a707cdb03a63ee1b5b9f7d92f669084d2f4",
        "f79ff4f9ff61c1e06ef91263e084a417ab5defc7694690bd6af464298a6a1ca7",
    ],
    "GPL-3.0": [
        "14112beca9c475503461ae947a56469c607bb3fc258bfca97d3153b07ba72b1d",
        "782cea8426d02846b9995be3fab882c5f9a29e31c69f5898e2b29baa06870e40",
        "ac35d42cb4198ead6aea7453acfb5146bf5aca1c218814584a5015592fd17323",
        "eed7faf87a6e014bfa1392db2f628663cfab8ceb1e576c4f051fc3de9712f1ee",
        "ff591bb9503099fec6f653c50a20c4872dc71cb42d46c376f53995d3996367b7",
    ],
    "ISC": [
        "016b5020c03ab4cda5c9af89c76c6260f9837970b13d431e4fa25869beb1a450",
        "08a8741436baed57bcf9388a8ed08541b823f35925fadad7fed5ae696176bc63",
        "0f4dbe909da8c04a78900de9011416a326b333768ee01137bfd302a6206f117b",
        "1b086d9fcc273e9313274a7b30f039b9f0b24d52d600e7e667862e8722b2abf0",
        "26eebfb597d50fcd090d0a41f2fc5caf33ac25a069f68fcf2ecb6a53bf6fdb93",
        "29a4d79b63661435edd3df9dde5d942f71f3202a0261cd876a1db30d05085ed4",
        "2ca2d1ff4c9cab1849313ddab628dd0788dbfa472a7dd51d27c021daa6aa3d2e",
        "35fc35c5d0e00990e46f9ce0dc77d52d943b23c2e978832f6088988c6e33d428",
        "395b8ec24264d61c5d7bb0d11942504a4768bbd7276f3007f18c026695bfd784",
        "4198d593db29acfd17f360d58733910d49bf346c4103850cde10da6201f02376",
        "491193a61f21a6dd1e08b2d3f830461092fa959f64a93b7b8c83078df06552d4",
        "5ee27d49ebbdf9a8decf410437586ac7b0bb8a155899fb7545aca0fe03799cb9",
        "608765070612b6f600c0b33e085689fa29e4aa29819e08667731d3a618ea799e",
        "8759e3c5265b221d0eb463b4772950a174e1db487da5105b1b66fe2b04465416",
        "8efb5e43337ca0c710e97d6cd0d0b397b02d61aeb5354337da3cf371ffa381d2",
        "9b718ab9ba2a8ab37930d3cbbb463c51e496a38fa96db628ef2c3bf44796b016",
        "b136435065756ff61701c5f109aa6acdd761096eee491342eae5e93dc6497e93",
        "c701b869efe2644b6979d67080ba398a215d8ee0c5030e8f3659dee83f1e14ac",
        "d07a36b4f7c3259adf6073615078af6316e6d65088441e8c4374d83bd2e4410e",
        "d87dbce53815e00ac600e0725715d4a82461f4f9f4f805dc36da3a53e9384aa8",
        "e6c8c4e1db58112ccc62c7d0ff4dff5ef9d6cccbe4a703420c007f416205e28f",
        "ebbb8c927b65f592620809aa48f06f7e915501f376b83d86852c773c57047970",
        "ed8e7451428eaa35a6e0ac251b280315899b7daf315a58f9591a8df4b457e0a4",
        "f7cb6f0f1fce8c6d0115226da1e88c6e2b593b2fc7379608dce16631add22bc7",
        "fc15ce5db678254277bf24bed0858cec5f3f9297c84c70ce3a8161341c64fd4b",
    ],
    "LGPL-2.0": [
        "2fa6780bf72ebdd67aed33669bacd4b67336c1bde9dc72103efc367326e1c7d8",
        "917ba60c9c8f97b1bf98358e5b2ef04edecb8d89469cf14713c88fcd71b26f45",
    ],
    "LGPL-2.1": [
        "2f0f7b0a364d8cc9ea6e681f4d50fc11fa9d01cde7aaefe1a03ab0ae3b372633",
        "8f826944eb79ba841668217f1d75c64e58589427aed6ae52c4024142cfe0ed17",
        "b96e31f80e9e10176ab2bf555517620a599c45c98cb1ba1e685c34c59a93f291",
    ],
    "LGPL-3.0": [
        "cfb9ce1de147a62e75b5bd2804131eb26a97baa257a9b8bfbf38dda72e10c428",
    ],
    "MIT": [
        "0933f280aff0f4b2b66988fcfd1679dceb1197a24b5329de1e3e8032cf461b6d",
        "0d0c37cc21c560e267feffbb232d55783883f1ee5ea796240ddea2ab3625d235",
        "2b41115e952a8cecd1ab3397a825d8cd2e1090abecfdb6e490f14caf069f6710",
        "376eb5cd86ca71d92ce42a29fe81fc2d010483bb0e3728e3f4527669ee7710c4",
        "66efc0595aeeb273d7e77b9280286aecad7b5181572193780c69827614973da3",
        "76ec53a3064577563f26bce0f1905d7dc76266166290839fcb210f258f537879",
        "7ab5f5a8f865b9b210ce687e6d733de9752be965f27db69d55ffc7e33cf4e476",
        "7dd16edaec7286a9944b96ba3663f039785ae70bd287a8f9facebbe1b78cb1f3",
        "81a61d35f6891e560d80c95e831624d3270eb7ccf5f492522851169cb355ddab",
        "9c03de94fa44a4c876dba5c86c82319d4fa477115447ee06989e18a57edf7e8a",
        "d276117a7bfe2584109faaffc3b19984220ee88f5710f4166d05e09218161a6e",
        "f586090cba76c81b8bee70e440384bf1361319c856405b358df204cd114cad86",
    ],
    "MPL-1.1": [
        "79231fa24ce695a4a0089c75b0c48179a2ff4f99fb8168f462485f318c8ebdbc",
    ],
    "MPL-2.0": [
        "049ce10fd81d6c93a0f376160c65dea8fe8410ba1d579ed811579cf6184206cc",
        "a8a9bc31fa1fb45b4589fa6446c90c273891c5171204ef391a7381ff8782f445",
    ],
}
