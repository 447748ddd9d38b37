from tests.conftest import *
