"""Manifest extraction and the certificate inventory."""

import shutil
import subprocess

import pytest
import yaml

from skyfold.operators.certificates import certificate_inventory, read_certificate
from skyfold.operators.manifests import extract_manifest
from skyfold.plans import objects as object_jobs
from skyfold.sources.tables import read_table

from .conftest import tables

FULL = "suites.interuss.dss.all_tests"


@pytest.mark.parametrize("text,expected", [
    (b"", (200, None, None, False, None)),
    (b"metadata: text\n", (200, None, None, False, None)),
    (b"- a\n- b\n", (200, None, None, False, None)),
    (b"metadata:\n  repository: acme/x\n  tag: 1.10\n", (200, "acme/x", "1.1", False, None)),
    (b"metadata:\n  repository: acme/x\n  tag: v2\nv1:\n  action:\n    test_suite:\n      suite_type: " + FULL.encode()
     + b"\n", (200, "acme/x", "v2", True, None)),
    (b"v1:\n  action:\n    test_suite:\n      suite_type: SUITES.interuss.dss.all_tests\n",
     (200, None, None, False, None)),
    (b"metadata:\n  repository: acme/x\nv1:\n  test_run:\n    resource:-\n      word\n  action:\n    test_suite:\n"
     b"      suite_type: " + FULL.encode() + b"\n", (200, "acme/x", None, True, None)),
    (b'{"metadata": {"repository": "j", "tag": 3}}', (200, "j", "3", False, None)),
])
def test_manifest_cases(text, expected):
    assert extract_manifest(text) == expected


def test_strict_mode_rejects_documents_that_are_not_mappings():
    assert extract_manifest(b"", strict=True)[0] == 500
    assert extract_manifest(b"- a\n- b\n", strict=True)[0] == 500
    assert extract_manifest(b"metadata: text\n", strict=True) == (200, None, None, False, None)


def test_broken_manifests_are_500():
    status, repo, tag, flag, error = extract_manifest(b"metadata: [unclosed\n")
    assert (status, repo, tag, flag) == (500, None, None, False) and error.startswith("not valid YAML")
    status, *_, error = extract_manifest(b"\xff\xfe metadata")
    assert status == 500 and error.startswith("not valid UTF-8")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_manifest_job_agrees_with_plain_parsing(spark, scale):
    got = {r.key: r for r in object_jobs.manifest_catalog_job(spark, tables(scale)).collect()}
    stored = read_table(spark, tables(scale), "objects").where("key like 'manifests/%.yaml'").collect()
    assert set(got) == {r.key for r in stored}
    for r in stored:
        try:
            doc = yaml.safe_load(bytes(r.content).decode("utf-8"))
            ok = True
        except (UnicodeDecodeError, yaml.YAMLError):
            ok, doc = False, None
        assert got[r.key].status == (200 if ok else 500)
        if ok and isinstance(doc, dict) and isinstance(doc.get("metadata"), dict):
            repo = doc["metadata"].get("repository")
            assert got[r.key].repository == (None if repo is None else str(repo))


def test_der_reader_rejects_garbage():
    with pytest.raises(ValueError):
        read_certificate(b"\x30\x03\x02\x01\x01")
    with pytest.raises(ValueError):
        read_certificate(b"not der at all")


@pytest.mark.skipif(shutil.which("openssl") is None, reason="openssl command not available")
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_certificates_agree_with_openssl(spark, scale):
    stored = {r.key: bytes(r.content) for r in read_table(spark, tables(scale), "objects").collect()}
    rows = object_jobs.certificate_inventory(spark, tables(scale)).collect()
    assert rows
    for r in rows:
        out = subprocess.run(["openssl", "x509", "-noout", "-fingerprint", "-sha1", "-enddate", "-startdate"],
                             input=stored[r.key], capture_output=True)
        assert (out.returncode == 0) == (r.status == 200), r.key
        if r.status == 200:
            fields = dict(line.split("=", 1) for line in out.stdout.decode().splitlines())
            assert fields["sha1 Fingerprint"] == r.fingerprint
            assert r.valid_to.strftime("%b %e %H:%M:%S %Y GMT").replace("  ", " ") == \
                fields["notAfter"].replace("  ", " ")
        else:
            assert r.subject is None and r.fingerprint is None


def test_scan_objects_reads_a_folder(spark, tmp_path):
    from skyfold.sources.objects import scan_objects
    root = tmp_path / "build-manifests"
    (root / "manifests" / "p").mkdir(parents=True)
    (root / "manifests" / "p" / "run-1.yaml").write_bytes(b"metadata:\n  repository: r\n  tag: 1.10\n")
    (root / "manifests" / "p" / "bad.yaml").write_bytes(b"\xff\xfe")
    got = {r.key: r for r in scan_objects(spark, str(root)).collect()}
    assert set(got) == {"manifests/p/run-1.yaml", "manifests/p/bad.yaml"}
    assert got["manifests/p/run-1.yaml"].bucket == "build-manifests"
    assert got["manifests/p/run-1.yaml"].text.startswith("metadata") and got["manifests/p/bad.yaml"].text is None
    from skyfold.operators.manifests import extract_manifests
    extracted = {r.key: (r.status, r.tag) for r in extract_manifests(scan_objects(spark, str(root))).collect()}
    assert extracted == {"manifests/p/run-1.yaml": (200, "1.1"), "manifests/p/bad.yaml": (500, None)}


def test_scan_leaves_no_file_out(spark, tmp_path):
    from skyfold.sources.objects import scan_objects, stored_files
    files = {"_x": b"a", ".x": b"b", "empty": b"", "a%20b+c": b"\xef\xbb\xbfbom \r\n", "Ünï cødé": b"\xff", "_d/.e/f.txt": b"deep ", "UP": b"x\0y", "f.gz": b"plain"}
    for name, content in files.items():
        path = tmp_path / "a%2Db" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    (tmp_path / "a%2Db" / "gone").symlink_to(tmp_path / "nowhere")  # a file that can't be read
    (tmp_path / "other").mkdir()
    got = {r.key: tuple(r) for r in stored_files(spark, str(tmp_path / "a%2Db"), str(tmp_path / "other")).collect()}
    gone = got.pop("gone", None)
    assert gone is None or gone[3:] == (False, None)

    def text(content):
        try:
            return content.decode()
        except UnicodeDecodeError:
            return None
    assert got == {k: ("a%2Db", k, len(c), text(c) is not None, text(c)) for k, c in files.items()}
    assert [r.key for r in scan_objects(spark, str(tmp_path / "a%2Db"), glob="*.txt").collect()] == ["_d/.e/f.txt"]


def test_crlf_and_chained_certificates_read_the_first_block(spark):
    from skyfold.sources.tables import SCHEMAS
    stored = read_table(spark, tables("sf0.001"), "objects").where("key like 'pki/%.pem'").collect()
    good = next(bytes(r.content) for r in stored if bytes(r.content).count(b"BEGIN CERTIFICATE") == 1)
    other = next(bytes(r.content) for r in stored if bytes(r.content) != good)
    variants = [("a.pem", good), ("crlf.pem", good.replace(b"\n", b"\r\n")), ("chain.crt", good + other),
                ("broken.pem", good.replace(b"M", b"#", 3))]
    rows = [(f"pki/p/e/{k}", "pki-store", len(v), None, v) for k, v in variants]
    got = {r.key.rsplit("/", 1)[1]: r for r in certificate_inventory(spark.createDataFrame(rows, SCHEMAS["objects"])).collect()}
    assert got["a.pem"].status == 200
    assert got["crlf.pem"].fingerprint == got["a.pem"].fingerprint == got["chain.crt"].fingerprint
    assert got["broken.pem"].status == 500 and got["broken.pem"].fingerprint is None


@pytest.mark.skipif(shutil.which("openssl") is None, reason="openssl command not available")
def test_certificate_that_practically_never_expires(spark, tmp_path):
    # A certificate made up for the test.
    subprocess.run(["openssl", "req", "-x509", "-newkey", "ec", "-pkeyopt", "ec_paramgen_curve:prime256v1", "-nodes",
                    "-keyout", str(tmp_path / "key"), "-out", str(tmp_path / "made_up.pem"), "-subj", "/CN=made-up",
                    "-days", "2900000"], check=True, capture_output=True)
    objects = spark.createDataFrame([("pki/made_up.pem", bytearray((tmp_path / "made_up.pem").read_bytes()))],
                                    "key string, content binary")
    row = certificate_inventory(objects).selectExpr("status", "year(valid_to) AS year").first()
    assert row.status == 200 and row.year > 9900
