"""Ordinary paragraphs in many languages, written for these tests."""

PARAGRAPHS = {
    "ru": "Вчера мы с братом поехали в старый город и весь день гуляли по узким улицам. На площади у реки стоял рынок, где продавали рыбу, хлеб и яблоки. "
    "Мы купили немного сыра и сели на скамейку, чтобы поесть и посмотреть на воду. Потом пошёл дождь, и мы спрятались в небольшом музее, где не было никого, кроме сторожа. "
    "Он рассказал нам, что город и река когда-то носили одно имя.",
    "uk": "Минулого літа ми жили в селі біля лісу, і щоранку я ходив до річки по воду. Дід казав, що в цій воді є залізо, і тому вона така холодна і смачна. "
    "Увечері ми сиділи на ґанку, пили чай і слухали, як у полі кричать птахи. Коли починався дощ, ми йшли в хату, і бабуся розповідала нам про те, як колись тут стояв млин і як його забрала вода.",
    "pl": "Wczoraj wieczorem poszliśmy do parku, bo było ciepło i nikt nie chciał siedzieć w domu. Na ławce przy stawie siedział starszy pan i karmił kaczki, a obok niego leżał pies. "
    "Zapytaliśmy go, czy często tu przychodzi, a on powiedział, że od wielu lat jest tu co wieczór. Potem wróciliśmy do domu i zrobiliśmy kolację, ale nie było już chleba i trzeba było iść do sklepu.",
    "it": "Ieri mattina sono andato al mercato con mia sorella, perché volevamo comprare il pesce e un po' di verdura per la cena. C'era molta gente e il sole era già alto. "
    "Un uomo che vendeva le arance ci ha detto che la strada per il mare era chiusa e che bisognava passare per la collina. Così abbiamo camminato per un'ora e siamo tornati a casa stanchi ma contenti, con le borse piene e la luce di mezzogiorno negli occhi.",
    "nl": "Gisteren ging ik met mijn broer naar het strand, omdat het mooi weer was en we allebei vrij hadden. We namen de trein van acht uur en waren de eersten op het zand. "
    "Het water was nog koud, maar dat gaf niet, want de zon scheen en er was geen wind. In de middag aten we een broodje in een klein café en praatten we met een vrouw die er al veertig jaar woont en elke dag in de zee zwemt.",
    "pt": "No sábado fomos à casa da minha avó, que fica no alto de uma colina, e ficamos lá até ao fim da tarde. Ela fez um bolo de laranja e contou histórias do tempo em que não havia estrada e as pessoas iam a pé para a cidade. "
    "O meu irmão dormiu no sofá e eu ajudei a apanhar as maçãs que o vento tinha deitado ao chão. Quando voltámos já era noite e não se via ninguém na rua.",
    "sv": "I går åkte vi till sjön för att bada, men det var så kallt i vattnet att bara min syster vågade hoppa i. Vi andra satt på bryggan och drack kaffe och såg på när båtarna kom in. "
    "En man som lagade nät sa att det skulle bli regn till kvällen, och det fick han rätt i. När vi kom hem var vi våta och trötta, men det var ändå en bra dag och vi ska åka dit igen i juli.",
    "cs": "Včera jsme šli na výlet do hor a vrátili jsme se až večer. Cesta vedla lesem a pak po louce, kde se pásly krávy a nikde nebylo vidět žádný dům. "
    "Na vrcholu jsme se najedli a dívali se na údolí, ve kterém se leskla řeka. Potom začalo pršet a my jsme se schovali pod skálu, ale déšť za chvíli přestal a na obloze se objevila duha, tak jsme se zase vydali na cestu dolů k vlaku.",
    "tr": "Dün sabah erkenden kalktım ve deniz kenarına indim, çünkü hava çok güzel ve sokaklar daha boştu. Kıyıda bir balıkçı ağlarını topluyor ve bir şarkı söylüyordu. Ona bir çay aldım ve bir saat kadar oturup konuştuk. "
    "Bana bu köyde doğduğunu ve hiç başka bir yerde yaşamadığını söyledi. Öğleden sonra eve döndüm, biraz kitap okudum ve akşam yemeği için annemle birlikte çorba yaptım. Gece çok sessizdi ve hemen uyudum.",
    "el": "Χθες το πρωί πήγα στην αγορά με τη μητέρα μου για να πάρουμε ψάρια και λαχανικά για το μεσημέρι. Ο ήλιος ήταν ήδη ψηλά και ο δρόμος ήταν γεμάτος κόσμο. "
    "Ένας γέρος που πουλούσε μέλι μας είπε ότι το χωριό του είναι πίσω από το βουνό και ότι το χειμώνα δεν μπορεί να έρθει στην πόλη. Μετά γυρίσαμε στο σπίτι και μαγειρέψαμε όλοι μαζί, και το βράδυ καθίσαμε στην αυλή και είπαμε ιστορίες.",
    "fi": "Eilen illalla kävelin järven rantaan, koska oli lämmin ja aurinko ei ollut vielä laskenut. Laiturilla istui naapurin poika, joka oli saanut kaksi kalaa ja oli niistä hyvin ylpeä. "
    "Hän sanoi, että vesi on nyt niin matalalla, että kivet näkyvät, ja että se on huono merkki. Minä en usko merkkeihin, mutta istuin hänen viereensä ja katsoin vettä. Kun tuli pimeä, menimme kotiin ja keitimme kahvia, ja hän lähti vasta kun kello oli yksi.",
    "hu": "Tegnap délután elmentünk a nagyapámhoz, aki egy kis faluban él a folyó mellett. A kertben ült egy fa alatt, és azt mondta, hogy már reggel óta vár minket. "
    "Hoztunk neki egy kis süteményt és egy új kalapot, mert a régi már nem volt jó. Utána lementünk a partra, és néztük, ahogy a hajók mennek a híd alatt. Este vacsorát főztünk, és ő elmesélte, hogy milyen volt az élet, amikor még nem volt villany a faluban.",
}
