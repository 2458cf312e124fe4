"""Statements by which texts name their licence, by family, and sentences that only sound like one."""

STATEMENTS = {
    "mit": (
        "released under the mit license",
        "this project is licensed under the terms of the mit license",
        "licensed under the mit license see the license file for details",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "distributed under the mit license",
    ),
    "apache-2.0": (
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "this project is released under the apache license 2 0",
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
    ),
    "gpl": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "released under the gnu general public license version 2 or later",
        "licensed under the gpl v3",
        "distributed under the terms of the gnu lesser general public license",
        "licensed under the gnu affero general public license version 3",
    ),
    "bsd": (
        "released under the bsd license",
        "licensed under the 3 clause bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "use of this source code is governed by a bsd style license",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "licensed under the isc license",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "licensed under the mozilla public license version 2 0",
    ),
    "cc-by": (
        "licensed under cc by 4 0",
        "this work is licensed under a creative commons attribution 4 0 international license",
        "text is available under the creative commons attribution sharealike license",
        "licensed under cc by sa 4 0",
    ),
    "cc-by-nc": (
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        "available under the creative commons attribution noncommercial noderivatives license",
        "licensed under cc by nc nd 4 0",
    ),
    "public-domain": (
        "this work is dedicated to the public domain under cc0 1 0 universal",
        "released into the public domain",
        "this is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "all rights reserved",
        "copyright all rights reserved no part of this publication may be reproduced without written permission",
        "copyright 2020 all rights reserved",
        "unauthorized copying of this file via any medium is strictly prohibited proprietary and confidential",
    ),
}

#: Everyday sentences with the words of licences.
NO_LICENCE = (
    "he lost his driving license in the city last year",
    "the council granted the restaurant a license to sell wine",
    "the public was free to enter the general assembly",
    "all members have equal rights under the law",
    "the room is reserved under the name of the guest",
    "she wrote the terms of the agreement in the file",
    "the software was sold with a copy of the book",
    "the new version of the program is free for students",
    "a public domain name costs ten dollars a year",
    "the apache people lived in the southwest",
    "work under pressure is common in creative teams",
    "the driver was asked for permission to use the car",
)
