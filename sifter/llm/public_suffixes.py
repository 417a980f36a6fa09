"""Public suffixes of more than one label: below them, each name is a site of its own.

Holds the common second-level suffixes of country domains, countries where
every second-level name is one, and platforms that give each user a subdomain.
Suffixes of three labels and regional ones, such as cities, are not listed.
"""

from __future__ import annotations

#: Second-level label and the top-level domains that use it as a suffix.
_SECOND_LEVEL = {
    "ac": "ae at be ci cn cr cy fj gn id il im in ir jp ke kr lk ls ma me mu mw mz ni nz pa pr rs rw se sz th "
          "tj tz ug uk vn za zm zw",
    "biz": "az bb cy et fj id in ki ls mv mw my ni nr pk pl pr ss tj tr tt vn zm",
    "co": "ae ag am ao at bb bi bj bw ci cl cm cr gg gl gy hu id il im in ir it je jp ke kr lc ls ma me mg mu "
          "mw mz na ni nz om pn pw rs rw st sz th tj tm tt tz ug uk us uz ve vi za zm zw",
    "com": "ac af ag ai al am ar au aw az ba bb bh bi bj bm bn bo br bs bt by bz ci cm cn co cu cv cw cy dm do "
           "dz ec ee eg es et fj fm fr ge gh gi gl gn gp gr gt gu gy hk hn hr ht im in io iq is jo kg ki km kp "
           "kw ky kz la lb lc lk lr lv ly mg mk ml mo ms mt mu mv mw mx my na nf ng ni nr om pa pe pf ph pk pl "
           "pr ps pt py qa re ro sa sb sc sd sg sh sl sn so ss st sv sy tj tm tn to tr tt tw ua ug uy uz vc ve "
           "vi vn vu ws ye zm",
    "coop": "ar br ht in km mv mw py rw tt",
    "edu": "ac af al ar au az ba bb bh bi bj bm bn bo br bs bt bz ci cn co cu cv cw dm do dz ec ee eg es et fm "
           "gd ge gh gi gl gn gp gr gt gu gy hk hn ht in iq is it jo kg ki km kn kp kw ky kz la lb lc lk lr ls "
           "lv ly me mg mk ml mn mo ms mt mv mw mx my mz ng ni nr om pa pe pf ph pk pl pn pr ps pt py qa rs sa "
           "sb sc sd sg sl sn so ss st sv sy tj tm to tr tt tw ua uy vc ve vn vu ws ye za zm",
    "firm": "co ht in nf ro ve",
    "gen": "in nz tr",
    "go": "ci cr id it jp ke kr pw th tj tz ug",
    "gob": "ar bo cl do ec es gt hn mx ni pa pe pk sv ve",
    "gouv": "ci fr ht km ml sn",
    "gov": "ac ae af al ar as au az ba bb bf bh bm bn br bs bt by bz cd cl cm cn co cu cx cy dm do dz ec ee eg "
           "et fj gd ge gh gi gn gr gu gy hk ie il in iq ir is it jo kg ki km kn kp kw kz la lb lc lk lr ls lt "
           "lv ly ma me mg mk ml mn mo mr ms mu mv mw my mz ng nr om ph pk pl pn pr ps pt py qa rs rw sa sb sc "
           "sd sg sh sl so ss sx sy tj tl tm tn to tr tt tw ua uk vc ve vn ws ye za zm zw",
    "govt": "nz",
    "id": "au ir lv ly us",
    "idv": "hk tw",
    "ind": "br gt in kw tn",
    "info": "au az bb bj bo co ec et fj gu ht hu in ke ki la ls mv na nf ni nr pk pl pr ro sd tn tr tt tz ve vn "
            "zm",
    "int": "ar az bo ci co cv in is la lk mv mw ni pt tj tt ve vn",
    "k12": "ec il tr vi",
    "ltd": "cy gi lk uk",
    "me": "in it ke so ss tz uk us",
    "med": "br ec ee ht ly om pa pro sa sd",
    "mil": "ac ae al ar az ba bo br by cl cn co cy do ec eg fj ge gh gt hn id in iq jo kg km kr kz lv mg mv my "
           "mz ng ni no nz pe ph pl py qa rw sh st sy tj tm to tr tw tz uy vc ve ye za zm zw",
    "mobi": "gp ke na ng tt tz",
    "ne": "jp ke kr pw tz ug us",
    "net": "ac ae af ag ai al am ar au az ba bb bh bj bm bn bo br bs bt bz ci cm cn co cu cw cy dm do dz ec eg "
           "et fj fm ge gg gl gn gp gr gt gu gy hk hn ht id il im in iq ir is je jo kg ki kn kw ky kz la lb lc "
           "lk lr ls lv ly ma me mk ml mo ms mt mu mv mw mx my mz nf ng ni nr nz om pa pe ph pk pl pn pr ps pt "
           "py qa rw sa sb sc sd sg sh sl so ss st sy th tj tm tn to tr tt tw ua uk uy uz vc ve vi vn vu ws ye "
           "za zm",
    "nhs": "uk",
    "nic": "in tj za",
    "nom": "ad ag co es fr km mg nc ni pa pe pl re ro tm ve za",
    "or": "at bi ci cr id it jp ke kr mu na pw th tz ug us",
    "org": "ac ae af ag ai al am ar au az ba bb bh bi bj bm bn bo br bs bt bw bz ci cn co cu cv cw cy dm do dz "
           "ec ee eg es et fj fm ge gg gh gi gl gn gp gr gt gu gy hk hn ht hu il im in iq ir is je jo kg ki km "
           "kn kp kw ky kz la lb lc lk lr ls lv ly ma me mg mk ml mn mo ms mt mu mv mw mx my mz na ng ni nr nz "
           "om pa pe pf ph pk pl pn pr ps pt py qa ro rs rw sa sb sc sd se sg sh sl sn so ss st sv sy sz tj tm "
           "tn to tr tt tw ua ug uk uy uz vc ve vi vn vu ws ye za zm zw",
    "plc": "ly uk",
    "police": "uk",
    "pro": "az br cy ec fj ht in mv na om pr tt vn",
    "sch": "ae id ir jo lk ly ng qa sa ss zm",
    "school": "museum na nz za",
    "tm": "cy dz fr hu km mc mg no pl ro se za",
    "web": "bo co do gu id lk nf ni pk tj tr ve za",
}
_PLATFORMS = ("appspot.com azurewebsites.net blogspot.com cloudfront.net firebaseapp.com fly.dev github.io gitlab.io "
              "herokuapp.com myshopify.com netlify.app onrender.com pages.dev readthedocs.io vercel.app web.app "
              "wixsite.com workers.dev")

TWO_LABELS = [*(f"{label}.{top}" for label, tops in _SECOND_LEVEL.items() for top in tops.split()), *_PLATFORMS.split()]
#: Top-level domains below which every name is a suffix.
ALL_BELOW = "bd ck er fk jm kh mm np pg".split()
